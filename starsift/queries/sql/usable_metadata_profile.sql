SELECT category_name, count(*) AS product_count, count(*) FILTER (has_usable_price) AS usable_price_count,
       sum(COLUMNS('has_(usable_(product_title|main_category|store|features|description|details))')::INT)::BIGINT
           AS '\1_count'
FROM product_base
GROUP BY category_name
