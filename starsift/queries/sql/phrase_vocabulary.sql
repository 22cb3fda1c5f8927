SELECT phrase, count(DISTINCT document_id) AS document_frequency, count(*) AS occurrence_count
FROM (SELECT document_id, unnest([pair, triple]) AS phrase FROM token_runs),
     (SELECT count(DISTINCT document_id) AS n FROM document_tokens)
WHERE phrase IS NOT NULL
GROUP BY phrase, n
HAVING document_frequency BETWEEN least(20, n / 60) AND n / 5
ORDER BY occurrence_count DESC, phrase
LIMIT 40000
