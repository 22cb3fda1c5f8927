SELECT text_view, count(*) AS document_count, count(*) FILTER (tokens = 0) AS blank_count,
       count(*) FILTER (tokens < 30) AS under_30_tokens_count, count(*) FILTER (tokens < 50) AS under_50_tokens_count,
       avg(tokens) AS average_token_count, median(tokens) AS median_token_count
FROM (SELECT unnest(['root_cause', 'product_cause']) AS text_view,
             unnest([root_cause_token_count, product_cause_token_count]) AS tokens
      FROM modeling_texts)
GROUP BY ALL
