SELECT document_id, sentiment_cohort,
       coalesce(string_agg(token, ' ' ORDER BY place), '') AS broad_text,
       coalesce(string_agg(token, ' ' ORDER BY place) FILTER (in_root_cause), '') AS root_cause_text,
       coalesce(string_agg(token, ' ' ORDER BY place) FILTER (in_product_cause), '') AS product_cause_text,
       count(token)::INT AS broad_token_count, count(*) FILTER (in_root_cause)::INT AS root_cause_token_count,
       count(*) FILTER (in_product_cause)::INT AS product_cause_token_count
FROM clipped_documents LEFT JOIN document_tokens USING (document_id)
GROUP BY ALL
