SELECT document_id, review_index, review_text,
       coalesce(string_agg(bucket_name, ',' ORDER BY bucket_order, bucket_name), '') AS matched_buckets,
       count(bucket_name)::INT AS matched_bucket_count,
       first(bucket_name ORDER BY primary_rank, bucket_name) AS review_primary_bucket
FROM rule_reviews LEFT JOIN review_buckets USING (document_id, review_index, review_text)
GROUP BY ALL
