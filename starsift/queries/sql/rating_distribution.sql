SELECT category_name, rating, count(*) AS review_count FROM filtered_reviews GROUP BY ALL
