SELECT document_id, sentiment_cohort, verified_purchase, price_band, issue_priority_level, parent_asin,
       product_display_name, document_chunk_number, review_count, quota AS target_review_count_for_product,
       count(*) AS sampled_review_count, count(*) / max(review_count) AS sampled_review_ratio,
       string_agg(review_text_for_modeling, ' review_boundary ' ORDER BY place) AS aggregated_text
FROM (SELECT *, if(rating < 3, dissatisfaction_review_capacity, satisfaction_review_capacity) AS capacity,
             least(review_count, ceil(target_review_count_per_sentiment * review_count / capacity)::BIGINT) AS quota
      FROM drawn_reviews JOIN text_strata USING (verified_purchase, price_band, issue_priority_level)
      WHERE stratum_evidence_level = 'Usable')
WHERE place <= quota
GROUP BY ALL
