SELECT category_name, exclusion_reason, count(*) AS review_count
FROM (SELECT category_name,
             unnest([if(is_primary_duplicate_record, NULL, 'Duplicate review record'),
                     if(review_text_clean IS NOT NULL, NULL, 'Blank review text'),
                     if(is_text_analysis_ready, NULL, 'Not ready for text analysis'),
                     if(has_usable_price, NULL, 'Missing usable price'),
                     if(has_usable_product_title, NULL, 'Missing usable product title'),
                     if(has_usable_store, NULL, 'Missing usable store'),
                     if(has_usable_features OR has_usable_description OR has_usable_details, NULL,
                        'Missing usable content metadata')]) AS exclusion_reason
      FROM review_product_base)
WHERE exclusion_reason IS NOT NULL
GROUP BY ALL
