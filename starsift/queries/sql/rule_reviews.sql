-- The reviews that the issue rules read, with their product's lower-case title.
SELECT document_id, review_index, string_agg(word, ' ' ORDER BY place) AS review_text,
       lower(product_display_name) AS title
FROM document_words JOIN review_documents USING (document_id)
WHERE document_id IN (SELECT document_id FROM modeling_texts WHERE product_cause_text <> '')
  AND word NOT IN (SELECT token FROM token_lists WHERE list_name IN ('remedy', 'delivery', 'evaluative'))
GROUP BY ALL
