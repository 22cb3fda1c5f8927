SELECT category_name, 'main_category' AS field, main_category AS category_value, count(*) AS row_count
FROM raw_products
GROUP BY ALL
UNION ALL
SELECT category_name, 'categories', element, count(*)
FROM raw_products JOIN category_elements USING (categories)
WHERE regexp_replace(element, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') <> ''
GROUP BY ALL
