SELECT *, if(max(gap_share) OVER (PARTITION BY topic_id) >= 0.40,
             first(family_name) OVER (PARTITION BY topic_id ORDER BY round(gap_share, 12) DESC, family_name),
             'Mixed') AS dominant_driver_family
FROM (SELECT topic_id, family_name, count(*) FILTER (belongs) AS phrase_count,
             sum(belongs::INT * phrase_ratio_gap) AS gap_score, gap_score / sum(phrase_ratio_gap) AS gap_share
      FROM (SELECT *, list_has_any(string_split(phrase, ' '), members) AS belongs
            FROM topic_phrase_lift,
                 (SELECT list_name AS family_name, list(token) AS members
                  FROM token_lists WHERE starts_with(list_name, 'family_') GROUP BY ALL))
      GROUP BY topic_id, family_name)
