SELECT category_name, review_month, count(*) AS review_count, avg(rating) AS average_rating,
       avg(is_low) AS low_rating_ratio, avg(is_high) AS high_rating_ratio, avg(votes) AS average_helpful_vote,
       avg(is_voted) AS helpful_vote_presence_ratio, avg(is_long) AS long_review_ratio,
       avg(is_verified) AS verified_purchase_ratio,
       CASE WHEN count(*) >= 10000 THEN 'High' WHEN count(*) >= 1000 THEN 'Moderate'
            WHEN count(*) >= 250 THEN 'Low' ELSE 'Very low' END AS monthly_sample_size_band,
       count(*) >= 1000 AS is_trend_analysis_eligible, count(*) >= 10000 AS is_high_confidence_trend_period
FROM review_indicators
GROUP BY ALL
