SELECT document_id, sentiment_cohort, verified_purchase, price_band, issue_priority_level, parent_asin,
       product_display_name, document_chunk_number, count(*) AS sampled_review_count,
       string_agg(review_text_for_modeling, ' review_boundary ' ORDER BY place) AS aggregated_text,
       review_count, average_rating, average_helpful_vote, average_review_text_length
FROM drawn_reviews
GROUP BY ALL
