-- Each token that can be part of a term, with the pair and the triple that start at it.
SELECT document_id, sentiment_cohort, token, token || ' ' || lead(token) OVER onward AS pair,
       pair || ' ' || lead(token, 2) OVER onward AS triple,
       lead(review_index) OVER onward = review_index AS is_pair_in_one_review
FROM document_tokens JOIN clipped_documents USING (document_id)
WHERE length(token) >= 3 AND NOT token GLOB '[0-9]*'
WINDOW onward AS (PARTITION BY document_id ORDER BY place)
