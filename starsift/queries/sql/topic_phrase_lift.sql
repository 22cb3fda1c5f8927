SELECT topic_id, phrase, in_d AS dissatisfaction_document_frequency, in_s AS satisfaction_document_frequency,
       (in_d / all_d + 1e-6) / (in_s / all_s + 1e-6) AS phrase_ratio_lift,
       in_d / all_d - in_s / all_s AS phrase_ratio_gap,
       row_number() OVER (PARTITION BY topic_id
                          ORDER BY phrase_ratio_lift DESC, phrase_ratio_gap DESC, in_d DESC, phrase)::INT AS phrase_rank
FROM (SELECT topic_id, phrase, count(*) FILTER (d) AS in_d, count(*) FILTER (s) AS in_s
      FROM (SELECT DISTINCT document_id, unnest([pair, triple]) AS phrase FROM token_runs)
      JOIN phrase_vocabulary USING (phrase) JOIN cohort_assignments USING (document_id)
      GROUP BY ALL)
JOIN (SELECT topic_id, count(*) FILTER (d) AS all_d, count(*) FILTER (s) AS all_s, sum(count(*)) OVER () AS n
      FROM cohort_assignments GROUP BY topic_id) USING (topic_id)
WHERE all_d > 0 AND all_s > 0 AND in_d >= least(20, n / 60) AND in_d + in_s >= least(30, n / 40)
  AND phrase_ratio_gap >= 0.015
