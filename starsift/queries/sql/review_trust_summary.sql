SELECT category_name,
       CASE verified_purchase WHEN true THEN 'Verified purchase' WHEN false THEN 'Non-verified purchase'
            ELSE 'Unknown verification' END AS verified_purchase_label,
       if(rating < 3, 'Low rating', if(rating = 3, 'Mid rating', 'High rating')) AS rating_group,
       count(*) AS review_count, avg(votes) AS average_helpful_vote, avg(is_voted) AS helpful_vote_presence_ratio,
       avg(review_text_length) AS average_review_text_length, avg(is_long) AS long_review_ratio,
       if(count(*) >= 100000, 'High', if(count(*) >= 10000, 'Moderate', 'Limited')) AS segment_evidence_level
FROM review_indicators
GROUP BY 1, 2, 3
