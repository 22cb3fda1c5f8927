SELECT document_id, review_index, sentiment_cohort, price_band, issue_priority_level,
       row_number() OVER (PARTITION BY sentiment_cohort, price_band, issue_priority_level
                          ORDER BY md5(concat_ws('|', 42, document_id, review_index)))::INT AS sample_rank,
       product_display_name, review_text
FROM review_issue_matches JOIN classify_document_issues USING (document_id)
WHERE matched_buckets = '' AND NOT has_any_bucket
QUALIFY sample_rank <= 20
