SELECT coalesce(a.sentiment_cohort, 'All') AS cohort, a.bucket_name AS bucket_a, b.bucket_name AS bucket_b,
       count(*) AS total_documents, sum(a.has_it)::BIGINT AS bucket_a_count, sum(b.has_it)::BIGINT AS bucket_b_count,
       sum(a.has_it * b.has_it)::BIGINT AS both_document_count,
       both_document_count / total_documents AS cooccurrence_ratio_total,
       both_document_count / greatest(bucket_a_count, 1) AS cooccurrence_ratio_with_bucket_a,
       both_document_count / greatest(bucket_b_count, 1) AS cooccurrence_ratio_with_bucket_b
FROM document_bucket_flags a JOIN document_bucket_flags b USING (document_id)
WHERE (a.bucket_order, a.bucket_name) < (b.bucket_order, b.bucket_name)
GROUP BY a.bucket_name, b.bucket_name, ROLLUP (a.sentiment_cohort)
