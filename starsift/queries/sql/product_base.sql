WITH stripped AS (
    SELECT * REPLACE (
               regexp_replace(product_title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product_title,
               regexp_replace(main_category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS main_category,
               regexp_replace(store, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS store),
           count(*) FILTER (price_amount > 0) OVER (PARTITION BY category_name ORDER BY price_amount) AS reached,
           count(*) FILTER (price_amount > 0) OVER (PARTITION BY category_name) AS priced
    FROM filtered_products)
SELECT category_name, parent_asin,
       nullif(regexp_replace(product_title, '[ \t\r\n\f]+', ' ', 'g'), '') AS product_title_clean,
       nullif(regexp_replace(main_category, '[ \t\r\n\f]+', ' ', 'g'), '') AS main_category_clean,
       nullif(regexp_replace(store, '[ \t\r\n\f]+', ' ', 'g'), '') AS store_clean,
       average_rating, rating_number, price_amount, categories_json, features_json, description_json, details_json,
       product_title_clean IS NOT NULL AS has_usable_product_title,
       main_category_clean IS NOT NULL AS has_usable_main_category,
       store_clean IS NOT NULL AS has_usable_store,
       (price_amount > 0) IS TRUE AS has_usable_price,
       price_amount <= 0 AS has_non_positive_price,
       (price_amount > min(price_amount) FILTER (price_amount > 0 AND 100 * reached >= 95 * priced)
                       OVER (PARTITION BY category_name)) IS TRUE AS price_above_p95_flag,
       (features_json NOT IN ('null', '[]')) IS TRUE AS has_usable_features,
       (description_json NOT IN ('null', '[]')) IS TRUE AS has_usable_description,
       (details_json NOT IN ('null', '{}')) IS TRUE AS has_usable_details
FROM stripped
