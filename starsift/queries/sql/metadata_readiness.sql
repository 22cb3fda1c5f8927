WITH shares AS (
    SELECT category_name, unit, count(*) AS total,
           avg(has_usable_product_title::INT) AS title, avg(has_usable_store::INT) AS store,
           avg(has_usable_features::INT) AS features, avg(has_usable_description::INT) AS description,
           avg(has_usable_details::INT) AS details,
           avg((has_usable_product_title
                AND (has_usable_features OR has_usable_description OR has_usable_details))::INT) AS minimum,
           avg((has_usable_product_title AND (has_usable_features OR has_usable_description))::INT) AS rich
    FROM (SELECT 'review' AS unit, category_name, COLUMNS('has_usable_.*') FROM review_indicators
          UNION ALL BY NAME
          SELECT 'product' AS unit, category_name, COLUMNS('has_usable_.*') FROM product_base)
    GROUP BY ALL)
SELECT category_name, r.total AS total_review_count, p.total AS total_product_count,
       r.title AS title_analysis_ready_review_ratio, r.store AS store_analysis_ready_review_ratio,
       r.features AS features_analysis_ready_review_ratio, r.description AS description_analysis_ready_review_ratio,
       r.details AS details_analysis_ready_review_ratio, r.minimum AS minimum_content_support_review_ratio,
       r.rich AS rich_content_support_review_ratio,
       p.title AS title_analysis_ready_product_ratio, p.store AS store_analysis_ready_product_ratio,
       p.features AS features_analysis_ready_product_ratio, p.description AS description_analysis_ready_product_ratio,
       p.details AS details_analysis_ready_product_ratio, p.minimum AS minimum_content_support_product_ratio,
       p.rich AS rich_content_support_product_ratio, content_analysis_coverage_ratio, content_analysis_coverage_level
FROM category_coverage
JOIN (FROM shares WHERE unit = 'review') r USING (category_name)
JOIN (FROM shares WHERE unit = 'product') p USING (category_name)
