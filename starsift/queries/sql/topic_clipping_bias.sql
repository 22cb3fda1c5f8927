SELECT sentiment_cohort, topic_id, clipping_applied, count(*) AS document_count,
       sum(sampled_review_count)::BIGINT AS sampled_reviews, avg(topic_strength) AS average_topic_strength,
       count(*) / sum(count(*)) OVER (PARTITION BY sentiment_cohort, topic_id) AS document_share_within_topic
FROM topic_assignments
GROUP BY sentiment_cohort, topic_id, clipping_applied
