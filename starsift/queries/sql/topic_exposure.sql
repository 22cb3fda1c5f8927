SELECT *, document_count_dissatisfaction / greatest(sum(document_count_dissatisfaction) OVER peers, 1)
              AS share_dissatisfaction,
       document_count_satisfaction / greatest(sum(document_count_satisfaction) OVER peers, 1) AS share_satisfaction,
       (share_dissatisfaction + 1e-6) / (share_satisfaction + 1e-6) AS share_lift
FROM (SELECT topic_id, dimension, segment,
             count(*) FILTER (d) AS document_count_dissatisfaction, count(*) FILTER (s) AS document_count_satisfaction,
             sum(d::INT * sampled_review_count)::BIGINT AS sampled_reviews_dissatisfaction,
             sum(s::INT * sampled_review_count)::BIGINT AS sampled_reviews_satisfaction
      FROM (SELECT *, unnest(['price_band', 'issue_priority_level', 'premium']) AS dimension,
                   unnest([price_band, issue_priority_level,
                           if(price_band IN ('Premium', 'Very premium'), 'Premium', 'Non-premium')]) AS segment
            FROM cohort_assignments)
      GROUP BY ALL)
WINDOW peers AS (PARTITION BY topic_id, dimension)
