SELECT category_name, count(*) AS review_count, count(kept) AS matched_review_count,
       count(*) - count(kept) AS unmatched_review_count,
       count(*) - count(parent_asin) AS missing_product_id_count,
       count(parent_asin) - count(known) AS missing_metadata_count,
       count(known) - count(kept) AS excluded_by_policy_count,
       count(kept) / count(*) AS matched_review_ratio, 1 - count(kept) / count(*) AS unmatched_review_ratio
FROM core_reviews
LEFT JOIN (SELECT category_name, parent_asin, 1 AS known FROM core_products) USING (category_name, parent_asin)
LEFT JOIN (SELECT category_name, parent_asin, 1 AS kept FROM filtered_products) USING (category_name, parent_asin)
GROUP BY ALL
