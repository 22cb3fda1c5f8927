SELECT sentiment_cohort, matched_bucket_count, count(*) AS document_count,
       sum(count(*)) OVER (PARTITION BY sentiment_cohort)::BIGINT AS cohort_document_count,
       document_count / cohort_document_count AS document_ratio
FROM classify_document_issues
GROUP BY sentiment_cohort, matched_bucket_count
