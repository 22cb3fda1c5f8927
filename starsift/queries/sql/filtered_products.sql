WITH allowed AS (
    SELECT category_name, categories AS categories_json, list(element ORDER BY element) AS elements
    FROM (SELECT DISTINCT category_name, categories, element
          FROM category_elements JOIN category_policy ON rule_type = 'allow_entity' AND rule_value = element)
    GROUP BY ALL)
SELECT p.* REPLACE (to_json(coalesce(elements, []))::VARCHAR AS categories_json)
FROM core_products p LEFT JOIN allowed USING (category_name, categories_json)
WHERE (elements IS NOT NULL
       OR EXISTS (FROM category_policy r
                  WHERE r.category_name = p.category_name AND rule_type = 'allow_main'
                    AND rule_value = main_category))
  AND NOT EXISTS (FROM category_policy r
                  WHERE r.category_name = p.category_name AND rule_type = 'exclude_main'
                    AND rule_value <> ''
                    AND rule_value = regexp_replace(main_category, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
