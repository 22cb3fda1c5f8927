-- The evidence on the topics of one model, whichever view it was fitted on.
SELECT topic_id, top_terms, document_count, average_topic_margin, core_ratio, document_share_lift,
       eligible_segment_ratio, premium AS premium_share_lift, priority AS priority_share_lift, breadth_type,
       if(document_share_lift >= 1.12, 'Strong', if(document_share_lift >= 1.05, 'Moderate', 'Weak'))
           AS signal_strength,
       CASE WHEN average_topic_margin >= 0.06 AND core_ratio >= 0.60 THEN 'High'
            WHEN average_topic_margin >= 0.04 AND core_ratio >= 0.45 THEN 'Moderate'
            ELSE 'Watch' END AS confidence_level,
       if(premium >= 1.08, 'Premium-tilted', if(premium <= 0.92, 'Non-premium-tilted', 'Balanced'))
           AS premium_exposure_type,
       if(priority >= 1.08, 'Priority-product-tilted', if(priority <= 0.92, 'Monitor-product-tilted', 'Balanced'))
           AS priority_exposure_type
FROM topic_summary
JOIN topic_top_terms USING (topic_id)
JOIN topic_cohort_lift USING (topic_id)
JOIN topic_breadth USING (topic_id)
LEFT JOIN (SELECT topic_id, share_lift AS premium FROM topic_exposure
           WHERE dimension = 'premium' AND segment = 'Premium') USING (topic_id)
LEFT JOIN (SELECT topic_id, share_lift AS priority FROM topic_exposure
           WHERE segment = 'Priority review') USING (topic_id)
WHERE sentiment_cohort = 'Dissatisfaction'
