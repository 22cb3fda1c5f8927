SELECT topic_id, price_band, issue_priority_level,
       count(*) FILTER (d) AS document_count_dissatisfaction, count(*) FILTER (s) AS document_count_satisfaction,
       sum(d::INT * sampled_review_count)::BIGINT AS sampled_reviews_dissatisfaction,
       sum(s::INT * sampled_review_count)::BIGINT AS sampled_reviews_satisfaction,
       avg(topic_strength) FILTER (d) AS average_topic_strength_dissatisfaction,
       avg(topic_strength) FILTER (s) AS average_topic_strength_satisfaction,
       document_count_dissatisfaction >= 25 AND document_count_satisfaction >= 25
           AND sampled_reviews_dissatisfaction >= 3000 AND sampled_reviews_satisfaction >= 3000
           AS is_segment_reporting_eligible
FROM cohort_assignments
GROUP BY topic_id, price_band, issue_priority_level
