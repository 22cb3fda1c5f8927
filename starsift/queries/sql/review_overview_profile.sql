SELECT category_name, count(*) AS review_count,
       min(review_date) AS min_review_date, max(review_date) AS max_review_date,
       count(*) - count(parent_asin) AS missing_parent_asin_count, count(*) - count(asin) AS missing_asin_count,
       count(*) - count(user_id) AS missing_user_id_count, count(*) - count(rating) AS missing_rating_count,
       count(*) - count(review_text) AS null_review_text_count, count(*) FILTER (body = '') AS blank_review_text_count,
       count(*) - count(review_title) AS null_review_title_count,
       count(*) FILTER (headline = '') AS blank_review_title_count,
       count(*) - count(review_timestamp_ms) AS missing_review_timestamp_count,
       count(*) - count(review_date) AS missing_review_date_count,
       count(*) FILTER (verified_purchase) AS verified_purchase_count,
       count(*) FILTER (NOT verified_purchase) AS non_verified_purchase_count,
       count(*) - count(verified_purchase) AS missing_verified_purchase_count,
       avg(rating) AS average_rating, avg(coalesce(helpful_vote, 0)) AS average_helpful_vote,
       avg(size) AS average_review_text_length
FROM stripped_reviews
GROUP BY ALL
