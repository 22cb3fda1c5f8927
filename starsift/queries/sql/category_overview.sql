SELECT feedback.*, COLUMNS('_coverage_ratio$'), COLUMNS('_coverage_level$'), COLUMNS('_month_count$')
FROM (SELECT category_name, count(*) AS analysis_review_count, avg(rating) AS average_rating,
             avg(is_one_star + is_five_star) AS extreme_rating_ratio, avg(is_five_star) AS five_star_ratio,
             avg(is_one_star) AS one_star_ratio, avg(is_low) AS low_rating_ratio, avg(is_high) AS high_rating_ratio,
             avg(votes) AS average_helpful_vote, avg(is_voted) AS helpful_vote_presence_ratio,
             avg(review_text_length) AS average_review_text_length, avg(is_long) AS long_review_ratio,
             avg(is_verified) AS verified_purchase_ratio
      FROM review_indicators
      GROUP BY ALL) feedback
JOIN category_coverage USING (category_name)
