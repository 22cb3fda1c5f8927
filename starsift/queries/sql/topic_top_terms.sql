WITH leaders AS (
    SELECT topic_id, list(term ORDER BY term_weight DESC, term)[:15] AS terms FROM topic_model GROUP BY ALL)
SELECT topic_id, top_terms, coalesce(max(overlap), 0) AS max_top_term_jaccard_overlap,
       coalesce(avg(overlap), 0) AS mean_top_term_jaccard_overlap
FROM (SELECT a.topic_id, array_to_string(a.terms, ', ') AS top_terms,
             len(list_intersect(a.terms, b.terms)) / list_unique(a.terms || b.terms) AS overlap
      FROM leaders a LEFT JOIN leaders b ON a.topic_id <> b.topic_id)
GROUP BY ALL
