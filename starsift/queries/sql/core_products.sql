SELECT category_name, parent_asin, title AS product_title, main_category, store, average_rating, rating_number,
       try_cast(regexp_extract(price, '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS price_amount,
       categories AS categories_json, features AS features_json,
       description AS description_json, details AS details_json
FROM raw_products
WHERE parent_asin IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY category_name, parent_asin
    ORDER BY rating_number DESC NULLS LAST, title NULLS FIRST, main_category NULLS FIRST, store NULLS FIRST,
             average_rating NULLS FIRST, price_amount NULLS FIRST, categories NULLS FIRST,
             features NULLS FIRST, description NULLS FIRST, details NULLS FIRST) = 1
