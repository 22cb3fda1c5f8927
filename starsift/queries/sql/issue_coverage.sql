SELECT sentiment_cohort, count(*) AS document_count, count(*) FILTER (has_any_bucket) AS any_bucket_count,
       count(*) FILTER (has_multiple_buckets) AS multi_bucket_count,
       count(*) FILTER (buckets = '') AS unclassified_count,
       count(*) FILTER (matched_review_count > 0) AS any_review_match_count,
       count(*) FILTER (matched_review_count > 0 AND buckets = '') AS review_match_but_no_bucket_count,
       count(*) FILTER (rule_review_count < 2) AS below_two_review_count,
       count(*) FILTER (rule_review_count < 2 AND matched_review_count > 0) AS lost_short_matched_count,
       any_bucket_count / count(*) AS any_bucket_ratio, multi_bucket_count / count(*) AS multi_bucket_ratio,
       unclassified_count / count(*) AS unclassified_ratio,
       review_match_but_no_bucket_count / count(*) AS review_match_but_no_bucket_ratio
FROM classify_document_issues
GROUP BY sentiment_cohort
