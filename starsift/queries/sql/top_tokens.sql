SELECT token, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, token)::INT AS token_rank
FROM document_tokens
GROUP BY token
QUALIFY token_rank <= 100
