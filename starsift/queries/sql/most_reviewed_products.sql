SELECT * FROM product_risk_signals ORDER BY category_name, review_count DESC, parent_asin LIMIT 100
