SELECT * FROM general_scope WHERE price_amount > 0
