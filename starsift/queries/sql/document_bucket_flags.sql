-- Every classified document with every bucket, and 1 where the document has it.
SELECT d.*, b.*, EXISTS (FROM document_bucket_counts c
                         WHERE c.document_id = d.document_id AND c.bucket_name = b.bucket_name
                           AND passes_document_threshold)::INT AS has_it
FROM classify_document_issues d, issue_buckets b
