-- One row for each review and bucket that it matches.
WITH texts AS (
    SELECT text, chr(2) || regexp_replace(text, '[^\pL\pN_]', chr(3) || '\0' || chr(2), 'g') || chr(3) AS fenced
    FROM (SELECT review_text AS text FROM rule_reviews UNION SELECT title FROM rule_reviews)),
hits AS (
    SELECT text, bucket_name, list(DISTINCT term_role) AS roles
    FROM texts
    JOIN fenced_terms
      ON CASE WHEN contains(fenced, phrase)
              THEN coalesce(contains(fenced[instr(fenced, phrase) + length(phrase):], later_phrase), true) END
    GROUP BY ALL)
SELECT document_id, review_index, review_text, b.bucket_name, bucket_order, primary_rank,
       list_contains(in_title.roles, 'title') IS TRUE AS title_hit,
       list_contains(in_review.roles, 'review') AS review_hit,
       list_contains(in_review.roles, 'failure') AS failure_hit,
       list_contains(list_concat(in_review.roles, in_title.roles), 'exclude') AS exclude_hit,
       title_hit OR (review_hit AND NOT title_only) AS object_gate
FROM rule_reviews
JOIN hits in_review ON in_review.text = review_text
JOIN issue_buckets b USING (bucket_name)
LEFT JOIN hits in_title ON in_title.text = title AND in_title.bucket_name = b.bucket_name
WHERE failure_hit AND NOT exclude_hit AND object_gate
