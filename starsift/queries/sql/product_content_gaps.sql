SELECT category_name, parent_asin, review_count, average_rating, low_rating_ratio, helpful_vote_presence_ratio,
       text_analysis_ready_ratio,
       CASE WHEN product_title IS NULL THEN 'Missing product title' WHEN is_bare THEN 'Missing minimum content support'
            WHEN is_plain THEN 'Missing rich content support' ELSE 'No major metadata gap' END AS metadata_gap_type,
       CASE WHEN product_title IS NULL OR content_analysis_coverage_level = 'Limited' THEN 'Use with caution'
            WHEN is_thin AND review_count >= greatest(250, reviews_p75) AND low_rating_ratio >= low_p90
                 AND helpful_vote_presence_ratio >= voted_p75 AND text_analysis_ready_ratio >= 0.80
            THEN 'Highest priority'
            WHEN (is_thin OR is_bare) AND review_count >= 100 AND low_rating_ratio >= low_p75
                 AND average_rating <= rating_p25
            THEN 'Priority review'
            ELSE 'Monitor' END AS metadata_improvement_priority
FROM product_measures
JOIN content_cutoffs USING (category_name)
JOIN (SELECT category_name, parent_asin, content_analysis_coverage_level,
             NOT (has_usable_features OR has_usable_description) AS is_plain,
             is_plain AND NOT has_usable_details AS is_bare,
             is_plain AND rich_content_support_product_ratio >= 0.70 AS is_thin
      FROM product_base JOIN metadata_readiness USING (category_name)) USING (category_name, parent_asin)
