SELECT category_name, verified_purchase, rating, count(*) AS review_count,
       avg(votes) AS average_helpful_vote, avg(is_voted) AS helpful_vote_presence_ratio,
       avg(review_text_length) AS average_review_text_length, avg(is_long) AS long_review_ratio
FROM review_indicators
GROUP BY ALL
