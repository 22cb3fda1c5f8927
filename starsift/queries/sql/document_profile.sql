SELECT sentiment_cohort, verified_purchase, price_band, issue_priority_level, count(*) AS document_count,
       sum(sampled_review_count)::BIGINT AS total_sampled_reviews, min(sampled_review_count) AS min_sampled_reviews,
       max(sampled_review_count) AS max_sampled_reviews, avg(aggregated_text_length) AS average_text_length,
       min(aggregated_text_length) AS min_text_length, max(aggregated_text_length) AS max_text_length,
       count(*) FILTER (is_usable) AS usable_document_count,
       count(*) FILTER (is_usable AND list_contains(string_split(aggregated_text, ' '), 'br')) AS break_token_count,
       count(*) FILTER (is_usable AND regexp_matches(aggregated_text, '[0-9][0-9]')) AS digit_sequence_count,
       count(*) FILTER (is_usable AND aggregated_text_length > 100000) AS very_long_count
FROM measured_documents
GROUP BY ALL
