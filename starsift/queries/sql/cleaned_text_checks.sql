WITH watched AS (
    SELECT 'phrase' AS check_type, token
    FROM (SELECT unnest(string_split(replacement, ' ')) AS token FROM text_rewrites) WHERE contains(token, '_')
    UNION SELECT list_name, token FROM token_lists WHERE list_name IN ('protected', 'technical')
    UNION VALUES ('residue', 'br'), ('residue', 'review_boundary'), ('non_ascii', '')),
texts AS (
    SELECT document_id, unnest([1, 2, 3]) AS step, unnest([aggregated_text, clipped_text, broad_text]) AS text
    FROM modeling_texts JOIN clipped_documents USING (document_id) JOIN review_documents USING (document_id)),
held AS (
    SELECT document_id, step, false AS is_non_ascii, unnest(regexp_extract_all(text, '[^ ]+')) AS word FROM texts
    UNION SELECT document_id, step, true, '' FROM texts WHERE strlen(text) > length(text))
SELECT check_type, token, (SELECT count(*) FROM modeling_texts) AS total_document_count,
       count(*) FILTER (step = 1) AS raw_document_count, count(*) FILTER (step = 2) AS clean_document_count,
       count(*) FILTER (step = 3) AS modeling_document_count,
       CASE WHEN max(step) = 3 THEN 'Present' WHEN count(step) > 0 THEN 'Removed' ELSE 'Absent' END AS token_status
FROM watched LEFT JOIN held ON word = token AND is_non_ascii = (check_type = 'non_ascii')
GROUP BY check_type, token
