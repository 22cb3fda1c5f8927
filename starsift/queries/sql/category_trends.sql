SELECT category_name, review_month, review_count,
       average_rating, low_rating_ratio, helpful_vote_presence_ratio, long_review_ratio,
       if(review_count >= 1000,
          avg(COLUMNS('^(average_rating|low_rating_ratio|helpful_vote_presence_ratio|long_review_ratio)$')) OVER (
              PARTITION BY category_name, review_count >= 1000 ORDER BY review_month NULLS FIRST ROWS 2 PRECEDING),
          NULL) AS '\1_3_month_moving_average',
       if(review_count >= 10000, 'High', if(review_count >= 1000, 'Moderate', 'Low')) AS trend_evidence_level
FROM monthly_category_signals
