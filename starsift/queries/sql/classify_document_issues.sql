SELECT document_id, d.sentiment_cohort, price_band, issue_priority_level, parent_asin, product_display_name,
       sampled_review_count, coalesce(names, '') AS buckets, coalesce(held, 0)::INT AS matched_bucket_count,
       matched_bucket_count >= 1 AS has_any_bucket, matched_bucket_count >= 2 AS has_multiple_buckets, primary_bucket,
       coalesce(reviews, 0) AS rule_review_count, coalesce(matches, 0) AS matched_review_count
FROM review_documents d
JOIN modeling_texts USING (document_id)
LEFT JOIN (SELECT document_id, string_agg(bucket_name, ',' ORDER BY bucket_order, bucket_name) AS names,
                  count(*) AS held, first(bucket_name ORDER BY matched_review_count DESC, bucket_name) AS primary_bucket
           FROM document_bucket_counts JOIN issue_buckets USING (bucket_name)
           WHERE passes_document_threshold
           GROUP BY ALL) USING (document_id)
LEFT JOIN (SELECT document_id, count(*) AS reviews, count(review_primary_bucket) AS matches
           FROM review_issue_matches
           GROUP BY ALL) USING (document_id)
WHERE product_cause_text <> ''
