SELECT a.sentiment_cohort, topic_id, count(*) AS document_count, sum(a.sampled_review_count)::BIGINT AS sampled_reviews,
       avg(topic_strength) AS average_topic_strength, median(topic_strength) AS median_topic_strength,
       avg(topic_margin) AS average_topic_margin, median(topic_margin) AS median_topic_margin,
       avg((topic_margin < 0.015)::INT) AS low_margin_ratio, avg(is_core::INT) AS core_ratio,
       avg(clipping_applied::INT) AS clipped_ratio, avg(average_rating) AS average_rating,
       avg(average_helpful_vote) AS average_helpful_vote
FROM topic_assignments a JOIN review_documents USING (document_id)
GROUP BY ALL
