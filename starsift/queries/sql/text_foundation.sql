WITH tokenised AS (
    SELECT *, regexp_extract_all(
                  lower(regexp_replace(coalesce(review_text_clean, ''), '(https?://|www\.)[^ ]+', ' ', 'g')),
                  '[a-z0-9]+') AS tokens
    FROM review_indicators
    WHERE category_name = 'Electronics')
SELECT parent_asin, asin, user_id, review_timestamp_ms, review_date, rating, helpful_vote_clean, verified_purchase,
       review_text_length, product_title_clean,
       coalesce(array_to_string(tokens, ' '), '') AS review_text_for_modeling, len(tokens)::INT AS token_count,
       len(regexp_extract_all(review_text_for_modeling, '[a-z]{2,}'))::INT AS alphabetic_token_count,
       review_text_length >= 30 AND token_count >= 5 AND alphabetic_token_count >= 3 AND NOT is_symbol_only_text
           AS is_text_modeling_candidate,
       if(rating < 3, 'Dissatisfaction', if(rating = 3, 'Neutral', 'Satisfaction')) AS sentiment_cohort,
       price_band, coalesce(p.issue_priority_level, 'Below product evidence threshold') AS issue_priority_level,
       CASE WHEN rating = 3 THEN 'Not target sentiment cohort'
            WHEN price_band IS NULL THEN 'Price unavailable'
            WHEN p.issue_priority_level IS NULL THEN 'Below product evidence threshold'
            WHEN NOT is_text_modeling_candidate THEN 'Not text-modeling eligible' END AS comparison_exclusion_reason
FROM tokenised
LEFT JOIN product_price_bands USING (category_name, parent_asin)
LEFT JOIN product_issue_priority p USING (category_name, parent_asin)
