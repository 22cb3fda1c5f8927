SELECT *, row_number() OVER (PARTITION BY category_name
                             ORDER BY review_count DESC, low_rating_ratio DESC, average_rating, parent_asin
                            )::INT AS category_rank
FROM product_content_gaps
WHERE metadata_improvement_priority = 'Use with caution'
QUALIFY category_rank <= 20
