-- Admitted reviews with their title and text stripped of Unicode white space, and never null.
SELECT *,
       coalesce(regexp_replace(review_title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS headline,
       coalesce(regexp_replace(review_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS body,
       length(body) AS size
FROM filtered_reviews
