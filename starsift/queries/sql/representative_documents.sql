SELECT document_id, a.sentiment_cohort, topic_id,
       row_number() OVER (PARTITION BY a.sentiment_cohort, topic_id
                          ORDER BY topic_strength DESC, document_id)::INT AS document_rank,
       topic_strength, a.price_band, a.issue_priority_level, a.sampled_review_count, product_display_name,
       broad_text[:600] AS text_preview
FROM topic_assignments a JOIN review_documents USING (document_id) JOIN modeling_texts USING (document_id)
QUALIFY document_rank <= 5
