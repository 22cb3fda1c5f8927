SELECT category_name, parent_asin, product_title, review_count,
       0.35 * low_rating_ratio + 0.20 * one_star_ratio + 0.15 * helpful_vote_presence_ratio
           + 0.15 * long_review_ratio + 0.15 * (1 - average_rating / 5) AS product_risk_score,
       dense_rank() OVER (PARTITION BY category_name
                          ORDER BY round(product_risk_score, 12) DESC, review_count DESC)::INT AS category_risk_rank,
       category_risk_rank <= 25 AS is_top_25
FROM product_measures
WHERE review_count >= 250
