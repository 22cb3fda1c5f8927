SELECT sentiment_cohort, bucket_name, business_label,
       coalesce(avg(has_it) FILTER (issue_priority_level = 'Monitor'), 0) AS monitor_exposure_ratio,
       coalesce(avg(has_it) FILTER (issue_priority_level = 'Priority review'), 0) AS priority_review_exposure_ratio,
       coalesce(avg(has_it) FILTER (issue_priority_level = 'Highest priority'), 0) AS highest_priority_exposure_ratio,
       (priority_review_exposure_ratio + 0.000001) / (monitor_exposure_ratio + 0.000001) AS priority_lift_vs_monitor,
       priority_review_exposure_ratio - monitor_exposure_ratio AS priority_gap_vs_monitor
FROM document_bucket_flags
GROUP BY sentiment_cohort, bucket_name, business_label
