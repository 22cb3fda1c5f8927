SELECT category_name, metadata_improvement_priority, metadata_gap_type, count(*) AS product_count
FROM product_content_gaps
GROUP BY ALL
