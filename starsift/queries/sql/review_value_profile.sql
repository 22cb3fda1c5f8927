SELECT category_name, count(*) AS review_count,
       count(*) - count(*) FILTER (rating BETWEEN 1 AND 5) AS invalid_rating_count,
       count(*) FILTER (rating = 0) AS zero_rating_count,
       count(*) - count(helpful_vote) AS missing_helpful_vote_count,
       count(*) FILTER (helpful_vote < 0) AS negative_helpful_vote_count,
       max(helpful_vote) AS max_helpful_vote,
       count(*) FILTER (review_date < DATE '1995-01-01') AS suspicious_early_review_date_count,
       count(*) FILTER (review_date > DATE '2024-01-01') AS future_review_date_count
FROM filtered_reviews
GROUP BY ALL
