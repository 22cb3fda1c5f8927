SELECT measure, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.50) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM (SELECT measure, [aggregated_text_length, sampled_review_count, average_rating, average_helpful_vote,
                       average_review_text_length][place] AS x
      FROM (VALUES (1, 'aggregated_text_length'), (2, 'sampled_review_count'), (3, 'average_rating'),
                   (4, 'average_helpful_vote'), (5, 'average_review_text_length')) AS wanted(place, measure)
      LEFT JOIN measured_documents ON true)
GROUP BY ALL
