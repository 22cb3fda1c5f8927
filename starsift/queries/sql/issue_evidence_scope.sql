SELECT sentiment_cohort, coalesce(reviews, 0) AS review_count, coalesce(eligible, 0) AS eligible_review_count,
       coalesce(sampled, 0)::BIGINT AS sampled_review_count, coalesce(clean, 0)::BIGINT AS clean_review_count,
       coalesce(kept, 0)::BIGINT AS kept_review_count, coalesce(ruled, 0)::BIGINT AS rule_review_count,
       coalesce(hits, 0)::BIGINT AS matched_review_count, coalesce(all_hits, 0) AS all_matched_review_count,
       rule_review_count / nullif(review_count, 0) AS review_coverage_ratio,
       matched_review_count / nullif(all_matched_review_count, 0) AS match_coverage_ratio,
       coalesce(c.document_count, 0) AS document_count, coalesce(c.below_two_review_count, 0) AS below_two_review_count,
       coalesce(c.lost_short_matched_count, 0) AS lost_short_matched_count,
       c.below_two_review_count / c.document_count AS below_two_review_ratio,
       c.lost_short_matched_count / c.document_count AS lost_short_matched_ratio,
       'Validated rule-based issue buckets applied to comparison-eligible Electronics NLP documents' AS evidence_scope
FROM (VALUES ('Dissatisfaction'), ('Satisfaction')) cohorts(sentiment_cohort)
LEFT JOIN (SELECT sentiment_cohort, count(*) AS reviews, count(*) - count(comparison_exclusion_reason) AS eligible,
                  count(review_primary_bucket) AS all_hits
           FROM classify_all_reviews GROUP BY ALL) USING (sentiment_cohort)
LEFT JOIN (SELECT sentiment_cohort, sum(sampled_review_count) AS sampled, sum(clean_review_count) AS clean,
                  sum(kept_review_count) AS kept
           FROM clipped_documents GROUP BY ALL) USING (sentiment_cohort)
LEFT JOIN (SELECT sentiment_cohort, sum(rule_review_count) AS ruled, sum(matched_review_count) AS hits
           FROM classify_document_issues GROUP BY ALL) USING (sentiment_cohort)
LEFT JOIN issue_coverage c USING (sentiment_cohort)
