SELECT * FROM product_content_actions WHERE category_priority_rank <= 20
