SELECT document_id, sentiment_cohort, price_band, issue_priority_level,
       row_number() OVER (PARTITION BY sentiment_cohort, price_band, issue_priority_level
                          ORDER BY md5('42|' || document_id))::INT AS sample_rank,
       sampled_review_count, aggregated_text_length
FROM measured_documents
WHERE is_usable
QUALIFY sample_rank <= 400
