SELECT topic_id, count(*) AS phrase_count, array_to_string(list(phrase ORDER BY phrase_rank)[:12], ', ') AS top_phrases
FROM topic_phrase_lift
GROUP BY ALL
