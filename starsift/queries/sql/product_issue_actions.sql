SELECT category_name, parent_asin, coalesce(product_title, 'ASIN ' || parent_asin) AS product_display_name,
       coalesce(store_name, 'Unknown store') AS store_display_name, review_count, average_rating, low_rating_ratio,
       issue_priority_level, evidence_confidence_level, product_identification_quality,
       row_number() OVER (PARTITION BY category_name, issue_priority_level
                          ORDER BY review_count DESC, low_rating_ratio DESC, average_rating, parent_asin
                         )::INT AS category_priority_rank,
       CASE WHEN content_analysis_coverage_level = 'Limited'
            THEN 'Few products in this category are well described; read with care'
            WHEN product_title IS NULL THEN 'The product has no title; confirm what it is before acting'
            ELSE 'No limitation in identifying the product' END AS business_use_caution
FROM product_issue_priority JOIN category_coverage USING (category_name)
WHERE issue_priority_level <> 'Monitor'
