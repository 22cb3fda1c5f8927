SELECT category_name, trend_evidence_level, count(*) AS month_count FROM category_trends GROUP BY ALL
