WITH audited AS (SELECT unnest(['protected', 'technical', 'remedy', 'delivery']) AS list_name),
held AS (SELECT list_name, token, document_id FROM token_lists JOIN document_tokens USING (token))
SELECT *, document_count / (SELECT nullif(count(DISTINCT document_id), 0) FROM document_tokens) AS document_ratio
FROM (SELECT list_name, token, count(DISTINCT document_id) AS document_count
      FROM audited JOIN held USING (list_name) GROUP BY ALL
      UNION ALL
      SELECT list_name, NULL, count(DISTINCT document_id) FROM audited LEFT JOIN held USING (list_name) GROUP BY ALL)
