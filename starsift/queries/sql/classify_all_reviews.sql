SELECT parent_asin, asin, user_id, review_timestamp_ms, review_date, rating, verified_purchase, sentiment_cohort,
       price_band, issue_priority_level, comparison_exclusion_reason, rule_text,
       coalesce(names, '') AS matched_buckets, coalesce(held, 0)::INT AS matched_bucket_count, review_primary_bucket
FROM rule_texts
LEFT JOIN (SELECT review_number, string_agg(bucket_name, ',' ORDER BY bucket_order, bucket_name) AS names,
                  count(*) AS held, first(bucket_name ORDER BY primary_rank, bucket_name) AS review_primary_bucket
           FROM all_review_buckets JOIN issue_buckets USING (bucket_name)
           GROUP BY ALL) USING (review_number)
