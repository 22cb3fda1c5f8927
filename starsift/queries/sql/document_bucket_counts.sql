SELECT document_id, bucket_name, sentiment_cohort, count(*) AS matched_review_count,
       kept_review_count AS review_total_count, count(*) / max(kept_review_count) AS matched_review_ratio,
       count(*) >= 2 AS passes_document_threshold
FROM review_buckets JOIN clipped_documents USING (document_id)
GROUP BY ALL
