SELECT category_name, scope_name,
       count(*) FILTER (is_primary_duplicate_record AND qualifies) AS review_count,
       count(*) AS total_review_count, review_count / total_review_count AS ready_ratio
FROM (SELECT category_name, is_primary_duplicate_record,
             unnest(['general', 'text', 'price', 'content', 'title', 'store', 'features', 'description']) AS scope_name,
             unnest([true, is_text_analysis_ready, has_usable_price,
                     has_usable_product_title AND (has_usable_features OR has_usable_description OR has_usable_details),
                     has_usable_product_title, has_usable_store, has_usable_features,
                     has_usable_description]) AS qualifies
      FROM review_product_base)
GROUP BY category_name, scope_name
