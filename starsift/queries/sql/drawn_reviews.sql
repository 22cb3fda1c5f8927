-- The reviews of all product groups that are large enough, in the order in which they are drawn.
SELECT *, row_number() OVER (siblings ORDER BY md5(concat(
              parent_asin, '|', asin, '|', user_id, '|', review_date, '|', review_text_for_modeling))) AS place,
       ((place + 249) // 250)::INT AS document_chunk_number,
       concat_ws('|', sentiment_cohort, verified_purchase, price_band, issue_priority_level, parent_asin,
                 'chunk_' || document_chunk_number) AS document_id,
       coalesce(product_title_clean, 'ASIN ' || parent_asin) AS product_display_name,
       count(*) OVER siblings AS review_count,
       sum(rating) OVER siblings / review_count AS average_rating,
       sum(coalesce(helpful_vote_clean, 0)) OVER siblings / review_count AS average_helpful_vote,
       sum(review_text_length) OVER siblings / review_count AS average_review_text_length
FROM text_foundation
WHERE comparison_exclusion_reason IS NULL AND verified_purchase IS NOT NULL
WINDOW siblings AS (PARTITION BY sentiment_cohort, verified_purchase, price_band, issue_priority_level, parent_asin)
QUALIFY review_count >= 25
