SELECT r.*, product_title_clean, main_category_clean, store_clean,
       average_rating AS product_average_rating, rating_number AS product_rating_number, price_amount,
       has_usable_product_title, has_usable_main_category, has_usable_store, has_usable_price,
       has_non_positive_price, price_above_p95_flag, has_usable_features, has_usable_description, has_usable_details
FROM review_base r JOIN product_base USING (category_name, parent_asin)
