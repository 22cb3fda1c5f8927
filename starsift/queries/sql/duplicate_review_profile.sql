SELECT category_name, count(*) AS unique_review_groups, count(*) FILTER (copies > 1) AS duplicated_review_groups,
       sum(copies)::BIGINT AS total_rows_in_grouping, sum(if(copies > 1, copies, 0))::BIGINT AS duplicated_rows
FROM (SELECT category_name, count(*) AS copies
      FROM filtered_reviews
      GROUP BY category_name, parent_asin, user_id, review_title, review_text, rating, review_timestamp_ms)
GROUP BY ALL
