-- The behavioural measures of every reviewed product.
SELECT category_name, parent_asin, product_title_clean AS product_title, store_clean AS store_name, price_amount,
       count(*) AS review_count, sum(rating) / count(*) AS average_rating,
       sum(is_low) / count(*) AS low_rating_ratio, sum(is_one_star) / count(*) AS one_star_ratio,
       avg(votes) AS average_helpful_vote, sum(is_voted) / count(*) AS helpful_vote_presence_ratio,
       avg(review_text_length) AS average_review_text_length, sum(is_long) / count(*) AS long_review_ratio,
       avg(is_verified) AS verified_purchase_ratio, sum(is_ready) / count(*) AS text_analysis_ready_ratio
FROM review_indicators
GROUP BY ALL
