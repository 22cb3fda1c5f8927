SELECT term, d AS dissatisfaction_document_frequency, s AS satisfaction_document_frequency,
       d / greatest(all_d, 1) AS dissatisfaction_ratio, s / greatest(all_s, 1) AS satisfaction_ratio,
       (dissatisfaction_ratio + 0.000001) / (satisfaction_ratio + 0.000001) AS lift,
       dissatisfaction_ratio - satisfaction_ratio AS ratio_gap, d >= 25 AND s >= 5 AS is_differential
FROM (SELECT term, count(DISTINCT document_id) FILTER (sentiment_cohort = 'Dissatisfaction') AS d,
             count(DISTINCT document_id) FILTER (sentiment_cohort = 'Satisfaction') AS s
      FROM (SELECT *, unnest([token, if(is_pair_in_one_review, pair, NULL)]) AS term FROM token_runs)
      WHERE term IS NOT NULL
      GROUP BY ALL),
     (SELECT count(*) FILTER (sentiment_cohort = 'Dissatisfaction') AS all_d,
             count(*) FILTER (sentiment_cohort = 'Satisfaction') AS all_s
      FROM clipped_documents)
WHERE d + s >= 10
