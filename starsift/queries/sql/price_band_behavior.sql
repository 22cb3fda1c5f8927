SELECT category_name, price_band, price_band_order, count(*) AS review_count, avg(rating) AS average_rating,
       avg(is_low) AS low_rating_ratio, avg(is_one_star) AS one_star_ratio, avg(votes) AS average_helpful_vote,
       avg(is_voted) AS helpful_vote_presence_ratio, avg(review_text_length) AS average_review_text_length,
       avg(is_long) AS long_review_ratio, avg(is_verified) AS verified_purchase_ratio, price_analysis_coverage_ratio,
       replace(price_analysis_coverage_level, 'Usable', 'Usable with caution') AS price_interpretation_strength
FROM review_indicators
JOIN product_price_bands USING (category_name, parent_asin)
JOIN category_coverage USING (category_name)
GROUP BY ALL
