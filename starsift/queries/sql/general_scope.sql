SELECT * FROM review_product_base WHERE duplicate_record_rank = 1
