SELECT category_name, parent_asin, product_title_clean AS product_display_name,
       coalesce(store_clean, 'Unknown store') AS store_display_name, review_count, g.average_rating, low_rating_ratio,
       metadata_gap_type, metadata_improvement_priority,
       if(review_count >= 250 AND text_analysis_ready_ratio >= 0.80 AND helpful_vote_presence_ratio >= voted_p75,
          'High', 'Moderate') AS evidence_confidence_level,
       row_number() OVER (PARTITION BY category_name, metadata_improvement_priority
                          ORDER BY review_count DESC, low_rating_ratio DESC, g.average_rating, parent_asin
                         )::INT AS category_priority_rank
FROM product_content_gaps g
JOIN product_base USING (category_name, parent_asin)
JOIN content_cutoffs USING (category_name)
WHERE metadata_improvement_priority IN ('Highest priority', 'Priority review')
