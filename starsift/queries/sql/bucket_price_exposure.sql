SELECT price_band, bucket_name,
       list_position(['Budget', 'Lower mid', 'Upper mid', 'Premium', 'Very premium'], price_band) AS price_band_order,
       business_label,
       coalesce(avg(has_it) FILTER (sentiment_cohort = 'Dissatisfaction'), 0) AS dissatisfaction_exposure_ratio,
       coalesce(avg(has_it) FILTER (sentiment_cohort = 'Satisfaction'), 0) AS satisfaction_exposure_ratio,
       (dissatisfaction_exposure_ratio + 0.000001) / (satisfaction_exposure_ratio + 0.000001) AS lift_vs_satisfaction,
       dissatisfaction_exposure_ratio - satisfaction_exposure_ratio AS exposure_gap
FROM document_bucket_flags
GROUP BY price_band, bucket_name, business_label
