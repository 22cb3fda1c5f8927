SELECT * FROM product_issue_actions WHERE category_priority_rank <= 20
