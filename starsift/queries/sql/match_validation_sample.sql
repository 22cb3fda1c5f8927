SELECT bucket_name, document_id, review_index,
       row_number() OVER (PARTITION BY bucket_name
                          ORDER BY md5(concat_ws('|', 42, bucket_name, document_id, review_index)))::INT AS sample_rank,
       price_band, issue_priority_level, product_display_name, review_text,
       title_hit, review_hit, failure_hit, exclude_hit, object_gate
FROM review_buckets
JOIN document_bucket_counts USING (document_id, bucket_name)
JOIN review_documents USING (document_id)
WHERE passes_document_threshold
QUALIFY sample_rank <= 50
