SELECT sentiment_cohort, price_band, issue_priority_level, count(*) AS document_count,
       sum(sampled_review_count)::BIGINT AS total_sampled_reviews, avg(aggregated_text_length) AS average_text_length
FROM stratified_document_sample
GROUP BY ALL
