SELECT bucket_name, parent_asin, business_label, product_display_name, price_band, issue_priority_level,
       count(*) AS document_count,
       row_number() OVER (PARTITION BY bucket_name ORDER BY count(*) DESC, parent_asin)::INT AS bucket_product_rank
FROM document_bucket_flags
WHERE has_it = 1
GROUP BY 1, 2, 3, 4, 5, 6
QUALIFY bucket_product_rank <= 20
