WITH cleaned AS (
    SELECT * REPLACE (floor(rating + 0.5)::BIGINT AS rating),
           regexp_replace(review_title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS headline,
           regexp_replace(review_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS body,
           nullif(regexp_replace(headline, '[ \t\r\n\f]+', ' ', 'g'), '') AS review_title_clean,
           nullif(regexp_replace(body, '[ \t\r\n\f]+', ' ', 'g'), '') AS review_text_clean,
           coalesce(review_text_clean, '') AS content
    FROM filtered_reviews
    WHERE rating BETWEEN 1 AND 5)
SELECT category_name, asin, parent_asin, user_id, rating,
       if(helpful_vote < 0, NULL, helpful_vote) AS helpful_vote_clean, helpful_vote < 0 AS had_negative_helpful_vote,
       verified_purchase, review_title_clean, review_text_clean, review_timestamp_ms, review_date, review_month,
       length(content)::INT AS review_text_length,
       regexp_matches(content, 'https?://|www\.') AS contains_url,
       NOT regexp_matches(content, '[A-Za-z0-9]') AS is_symbol_only_text,
       length(content) >= 30 AND regexp_matches(content, '[A-Za-z]{3}') AS is_text_analysis_ready,
       count(*) OVER copies AS duplicate_group_size,
       row_number() OVER (copies ORDER BY asin NULLS FIRST, helpful_vote NULLS FIRST,
                          verified_purchase NULLS FIRST)::INT AS duplicate_record_rank,
       duplicate_record_rank = 1 AS is_primary_duplicate_record
FROM cleaned
WINDOW copies AS (PARTITION BY category_name, parent_asin, user_id, rating, review_timestamp_ms,
                               review_title_clean, review_text_clean)
