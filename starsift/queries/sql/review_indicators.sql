-- The primary records, with each behavioural measure as a value whose mean is that measure.
SELECT *, (rating = 1)::INT AS is_one_star, (rating = 5)::INT AS is_five_star,
       (rating IN (1, 2))::INT AS is_low, (rating IN (4, 5))::INT AS is_high,
       coalesce(helpful_vote_clean, 0) AS votes, (votes > 0)::INT AS is_voted,
       (review_text_length >= 250)::INT AS is_long, (verified_purchase IS TRUE)::INT AS is_verified,
       is_text_analysis_ready::INT AS is_ready
FROM review_product_base
WHERE is_primary_duplicate_record
