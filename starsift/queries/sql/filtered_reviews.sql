SELECT * FROM core_reviews SEMI JOIN filtered_products USING (category_name, parent_asin)
