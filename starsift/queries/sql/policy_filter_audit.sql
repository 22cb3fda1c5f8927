WITH counted AS (
    SELECT category_name,
           (SELECT count(*) FROM core_products WHERE category_name = c.category_name) AS products,
           (SELECT count(*) FROM filtered_products WHERE category_name = c.category_name) AS kept_products,
           (SELECT count(*) FROM core_reviews WHERE category_name = c.category_name) AS reviews,
           (SELECT count(*) FROM filtered_reviews WHERE category_name = c.category_name) AS kept_reviews
    FROM (SELECT category_name FROM core_products UNION SELECT category_name FROM core_reviews) c)
SELECT category_name,
       products AS original_product_count, kept_products AS filtered_product_count,
       products - kept_products AS excluded_product_count,
       kept_products / nullif(products, 0) AS retained_product_ratio,
       reviews AS original_review_count, kept_reviews AS filtered_review_count,
       reviews - kept_reviews AS excluded_review_count, kept_reviews / nullif(reviews, 0) AS retained_review_ratio,
       (SELECT count(DISTINCT parent_asin) FROM core_reviews
        WHERE category_name = c.category_name) AS original_distinct_parent_asin_count,
       (SELECT count(DISTINCT parent_asin) FROM filtered_reviews
        WHERE category_name = c.category_name) AS filtered_distinct_parent_asin_count,
       (SELECT count(*) FROM filtered_reviews r ANTI JOIN filtered_products USING (category_name, parent_asin)
        WHERE r.category_name = c.category_name) AS unmatched_filtered_review_count
FROM counted c
