-- The documents with their length, and whether they are usable.
SELECT *, length(aggregated_text)::INT AS aggregated_text_length,
       aggregated_text_length >= 100 AND sampled_review_count >= 25 AS is_usable
FROM review_documents
