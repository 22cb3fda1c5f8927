SELECT category_name, total_review_count,
       coalesce(hits['Duplicate review record'], 0) AS excluded_duplicate_review_count,
       coalesce(hits['Blank review text'], 0) AS excluded_blank_text_review_count,
       coalesce(hits['Not ready for text analysis'], 0) AS excluded_text_analysis_review_count,
       coalesce(hits['Missing usable price'], 0) AS excluded_price_analysis_review_count,
       coalesce(hits['Missing usable product title'], 0) AS excluded_title_analysis_review_count,
       coalesce(hits['Missing usable store'], 0) AS excluded_store_analysis_review_count,
       coalesce(hits['Missing usable content metadata'], 0) AS excluded_content_analysis_review_count,
       COLUMNS('(.*_analysis_review_count)') AS 'included_\1'
FROM category_coverage
LEFT JOIN (SELECT category_name, map_from_entries(list((exclusion_reason, review_count))) AS hits
           FROM scope_exclusions
           GROUP BY ALL) USING (category_name)
