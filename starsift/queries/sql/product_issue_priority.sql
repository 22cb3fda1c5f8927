SELECT category_name, parent_asin, product_title, store_name, review_count, average_rating, low_rating_ratio,
       one_star_ratio, helpful_vote_presence_ratio, text_analysis_ready_ratio,
       CASE WHEN review_count >= greatest(1000, review_count_p75) AND low_rating_ratio >= low_rating_ratio_p90
                 AND helpful_vote_presence_ratio >= helpful_vote_presence_ratio_p75
                 AND (one_star_ratio >= one_star_ratio_p75 OR average_rating <= average_rating_p10)
            THEN 'Highest priority'
            WHEN low_rating_ratio >= low_rating_ratio_p75 AND average_rating <= average_rating_p25
            THEN 'Priority review'
            ELSE 'Monitor' END AS issue_priority_level,
       if(review_count >= 1000 AND text_analysis_ready_ratio >= 0.80 AND product_title IS NOT NULL,
          'High', 'Moderate') AS evidence_confidence_level,
       if(product_title IS NULL, 'Low',
          if(content_analysis_coverage_level = 'Limited', 'Moderate', 'High')) AS product_identification_quality
FROM product_measures JOIN peer_cutoffs USING (category_name) JOIN category_coverage USING (category_name)
WHERE review_count >= 250
