WITH counts AS (
    SELECT document_id, term, sentiment_cohort, count(*) AS term_count
    FROM (SELECT *, unnest([token, pair]) AS term FROM token_runs)
    WHERE term IS NOT NULL
    GROUP BY ALL),
vocabulary AS (
    SELECT term, n, count(*) AS document_frequency
    FROM counts,
         (SELECT count(*) AS n FROM modeling_texts WHERE sentiment_cohort = 'Dissatisfaction' AND broad_text <> '')
    WHERE sentiment_cohort = 'Dissatisfaction'
    GROUP BY term, n
    HAVING count(*) >= least(25, n / 30) AND 100 * count(*) <= 35 * n
    ORDER BY sum(term_count) DESC, term
    LIMIT 30000)
SELECT document_id, term, sentiment_cohort, term_count, document_frequency,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY document_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * (1 + ln((1 + n) / (1 + document_frequency))) AS raw
      FROM counts JOIN vocabulary USING (term))
