WITH shares AS (
    SELECT topic, cohort, count(*) FILTER (topic_id = topic) AS documents,
           coalesce(avg((topic_id = topic)::INT), 0) AS by_document,
           coalesce(sum(sampled_review_count) FILTER (topic_id = topic) / sum(sampled_review_count), 0) AS by_review,
           coalesce(sum(topic_weights[topic + 1]) / nullif(sum(list_sum(topic_weights)), 0), 0) AS by_weight
    FROM (SELECT DISTINCT topic_id AS topic, unnest(['Dissatisfaction', 'Satisfaction']) AS cohort FROM topic_model)
    LEFT JOIN topic_assignments ON sentiment_cohort = cohort
    GROUP BY topic, cohort)
SELECT topic AS topic_id, d.documents AS document_count_dissatisfaction, s.documents AS document_count_satisfaction,
       d.by_document AS document_share_dissatisfaction, s.by_document AS document_share_satisfaction,
       d.by_review AS review_share_dissatisfaction, s.by_review AS review_share_satisfaction,
       d.by_weight AS weight_share_dissatisfaction, s.by_weight AS weight_share_satisfaction,
       if(d.documents * s.documents > 0, (d.by_document + 1e-6) / (s.by_document + 1e-6), NULL) AS document_share_lift,
       if(d.documents * s.documents > 0, (d.by_review + 1e-6) / (s.by_review + 1e-6), NULL) AS review_share_lift,
       (d.by_weight + 1e-6) / (s.by_weight + 1e-6) AS weight_share_lift,
       d.by_document - s.by_document AS document_share_gap, d.by_weight - s.by_weight AS weight_share_gap
FROM (FROM shares WHERE cohort = 'Dissatisfaction') d JOIN (FROM shares WHERE cohort = 'Satisfaction') s USING (topic)
