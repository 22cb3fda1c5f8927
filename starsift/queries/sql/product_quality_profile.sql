SELECT category_name, count(*) AS product_count,
       count(*) - count(product_title) AS null_product_title_count,
       count(*) - count(*) FILTER (regexp_matches(product_title, '[^\s\v\x85\pZ]')) AS blank_product_title_count,
       count(*) - count(main_category) AS null_main_category_count,
       count(*) - count(*) FILTER (regexp_matches(main_category, '[^\s\v\x85\pZ]')) AS blank_main_category_count,
       count(*) - count(store) AS null_store_count,
       count(*) - count(*) FILTER (regexp_matches(store, '[^\s\v\x85\pZ]')) AS blank_store_count,
       count(*) - count(price_amount) AS missing_price_count,
       count(*) FILTER (price_amount <= 0) AS non_positive_price_count,
       count(*) FILTER (price_amount > 0) AS usable_price_count,
       count(*) FILTER (price_amount > 1000) AS high_price_count,
       count(*) - count(average_rating) AS missing_average_rating_count,
       count(*) - count(rating_number) AS missing_rating_number_count,
       count(*) FILTER (coalesce(features_json, 'null') IN ('null', '[]')) AS missing_features_json_count,
       count(*) FILTER (coalesce(description_json, 'null') IN ('null', '[]')) AS missing_description_json_count,
       count(*) FILTER (coalesce(details_json, 'null') IN ('null', '{}')) AS missing_details_json_count,
       avg(price_amount) AS average_price_amount, max(price_amount) AS max_price_amount
FROM filtered_products
GROUP BY ALL
