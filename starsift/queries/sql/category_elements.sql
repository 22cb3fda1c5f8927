-- The distinct strings in each categories text that is a JSON array of scalars.
SELECT DISTINCT categories, item ->> '$' AS element
FROM (SELECT categories, unnest(items) AS item
      FROM (SELECT DISTINCT categories, json_extract(if(json_valid(categories), categories, '[]'), '$[*]') AS items
            FROM raw_products)
      WHERE len([item FOR item IN items IF json_type(item) IN ('ARRAY', 'OBJECT')]) = 0)
WHERE json_type(item) = 'VARCHAR'
