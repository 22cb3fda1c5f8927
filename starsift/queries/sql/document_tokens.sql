-- The modelling tokens of the broad view, and whether the two cause views keep them.
SELECT document_id, review_index, place, token,
       token NOT IN (SELECT token FROM token_lists WHERE list_name IN ('remedy', 'evaluative')) AS in_root_cause,
       token NOT IN (SELECT token FROM token_lists
                     WHERE list_name IN ('remedy', 'evaluative', 'delivery')) AS in_product_cause
FROM (SELECT document_id, review_index, place, coalesce(base_form, word) AS token
      FROM document_words LEFT JOIN token_forms f ON f.token = word)
WHERE NOT regexp_full_match(token, '[0-9]+')
  AND token NOT IN (SELECT token FROM token_lists WHERE list_name = 'stopword')
  AND (length(token) >= 3 OR token IN (SELECT token FROM token_lists WHERE list_name IN ('protected', 'technical')))
