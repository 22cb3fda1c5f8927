WITH paired AS (
    SELECT verified_purchase, price_band, issue_priority_level,
           count(DISTINCT parent_asin) FILTER (rating < 3) AS dissatisfaction_product_group_count,
           count(*) FILTER (rating < 3) AS dissatisfaction_review_capacity,
           count(DISTINCT parent_asin) FILTER (rating > 3) AS satisfaction_product_group_count,
           count(*) FILTER (rating > 3) AS satisfaction_review_capacity,
           least(dissatisfaction_review_capacity, satisfaction_review_capacity) AS balanced_review_capacity,
           (SELECT count(*) FROM text_foundation WHERE comparison_exclusion_reason IS NULL) AS scope_size
    FROM drawn_reviews
    GROUP BY 1, 2, 3
    HAVING count(DISTINCT sentiment_cohort) = 2),
rated AS (
    SELECT *, CASE WHEN least(dissatisfaction_product_group_count, satisfaction_product_group_count)
                        < least(25, scope_size / 10000) THEN 'Limited'
                   WHEN balanced_review_capacity < least(50000, scope_size / 50) THEN 'Comparison thin'
                   ELSE 'Usable' END AS stratum_evidence_level
    FROM paired)
SELECT * EXCLUDE (scope_size),
       round(least(40000000, scope_size) * balanced_review_capacity
             / (20 * sum(balanced_review_capacity) FILTER (stratum_evidence_level = 'Usable') OVER ())
            )::BIGINT AS target_review_count_per_sentiment
FROM rated
