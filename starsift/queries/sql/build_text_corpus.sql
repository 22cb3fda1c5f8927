SELECT document_id, sentiment_cohort, verified_purchase, price_band, issue_priority_level, parent_asin,
       product_display_name,
       if(sentiment_cohort = 'Dissatisfaction', 'Topic modeling target', 'Comparison baseline') AS analysis_pool_role,
       target_review_count_per_sentiment, sampled_review_count,
       sum(sampled_review_count) OVER (
           PARTITION BY sentiment_cohort, verified_purchase, price_band, issue_priority_level
           ORDER BY md5(document_id))::BIGINT AS cumulative_sampled_review_count,
       aggregated_text, length(aggregated_text)::INT AS aggregated_text_length
FROM balanced_documents JOIN text_strata USING (verified_purchase, price_band, issue_priority_level)
QUALIFY cumulative_sampled_review_count - sampled_review_count < target_review_count_per_sentiment
