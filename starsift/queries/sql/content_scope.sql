SELECT * FROM general_scope
WHERE product_title_clean IS NOT NULL AND true IN (has_usable_features, has_usable_description, has_usable_details)
