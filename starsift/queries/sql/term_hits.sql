-- One row for each review and term that hits it where the term's role applies.
WITH texts AS (
    SELECT text, chr(2) || regexp_replace(text, '[^\pL\pN_]', chr(3) || '\0' || chr(2), 'g') || chr(3) AS fenced
    FROM (SELECT rule_text AS text FROM rule_texts UNION SELECT title FROM rule_texts)),
hits AS MATERIALIZED (
    SELECT text, fenced_terms.*
    FROM texts
    JOIN fenced_terms
      ON CASE WHEN contains(fenced, phrase)
              THEN coalesce(contains(fenced[instr(fenced, phrase) + length(phrase):], later_phrase), true) END),
placed AS (
    SELECT review_number, rule_text, hits.* FROM rule_texts JOIN hits ON text = rule_text
    WHERE term_role IN ('review', 'failure', 'exclude')
    UNION ALL
    SELECT review_number, rule_text, hits.* FROM rule_texts JOIN hits ON text = title
    WHERE term_role IN ('title', 'exclude'))
SELECT DISTINCT review_number, bucket_name, term_role, translate(phrase, chr(2) || chr(3), '') AS phrase,
       translate(later_phrase, chr(2) || chr(3), '') AS later_phrase,
       CASE WHEN term_role = 'title' OR (term_role = 'review' AND NOT title_only) THEN 'object' ELSE term_role END AS part
FROM placed JOIN issue_buckets USING (bucket_name)
WHERE rule_text <> ''
