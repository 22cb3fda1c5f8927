SELECT bucket_name, bucket_order, business_label,
       dissatisfied AS dissatisfaction_document_count, satisfied AS satisfaction_document_count,
       d AS dissatisfaction_ratio, s AS satisfaction_ratio,
       (d + 0.000001) / (s + 0.000001) AS lift_vs_satisfaction, d - s AS ratio_gap,
       CASE WHEN dissatisfied < 100 THEN 'Niche signal'
            WHEN lift_vs_satisfaction >= 8 AND d >= 0.03 THEN 'Strong dissatisfaction separator'
            WHEN lift_vs_satisfaction >= 4 AND d >= 0.03 THEN 'Moderate dissatisfaction separator'
            WHEN d >= 0.08 THEN 'Broad operational risk' ELSE 'Supporting signal' END AS business_signal_type,
       CASE WHEN dissatisfied >= 1000 THEN 'High' WHEN dissatisfied >= 300 THEN 'Moderate'
            WHEN dissatisfied >= 100 THEN 'Limited' ELSE 'Low' END AS evidence_level,
       CASE WHEN dissatisfied < 100 THEN 'Low volume; use as niche signal'
            WHEN satisfied < 50 THEN 'Small comparison baseline; interpret lift cautiously'
            ELSE 'Suitable for business interpretation' END AS interpretation_caution
FROM (SELECT bucket_name, b.bucket_order, b.business_label,
             count(*) FILTER (has_it = 1 AND sentiment_cohort = 'Dissatisfaction') AS dissatisfied,
             count(*) FILTER (has_it = 1 AND sentiment_cohort = 'Satisfaction') AS satisfied,
             coalesce(avg(has_it) FILTER (sentiment_cohort = 'Dissatisfaction'), 0) AS d,
             coalesce(avg(has_it) FILTER (sentiment_cohort = 'Satisfaction'), 0) AS s
      FROM issue_buckets b LEFT JOIN document_bucket_flags USING (bucket_name)
      GROUP BY ALL)
