-- The issue terms with every word fenced in, so that a term stands alone wherever a fenced text contains it.
SELECT bucket_name, term_role,
       chr(2) || regexp_replace(phrase, '[^\pL\pN_]', chr(3) || '\0' || chr(2), 'g') || chr(3) AS phrase,
       chr(2) || regexp_replace(later_phrase, '[^\pL\pN_]', chr(3) || '\0' || chr(2), 'g') || chr(3) AS later_phrase
FROM issue_terms
