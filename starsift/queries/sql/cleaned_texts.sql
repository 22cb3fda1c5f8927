-- Each distinct tokenised review text, and what cleaning makes of it.
WITH rules AS (
    SELECT coalesce(list(['<' || replace(phrase, ' ', '><') || '>', '<' || replace(replacement, ' ', '><') || '>']
                         ORDER BY rule_order), []) AS steps
    FROM text_rewrites),
bracketed AS (
    SELECT *, regexp_replace('<' || replace(original, ' ', '><') || '>', '<br>|<videoid>', '', 'g') AS marked
    FROM (SELECT DISTINCT review_text_for_modeling AS original FROM text_foundation)),
rewritten AS (
    SELECT original,
           list_reduce(steps, lambda text, step: [replace(text[1], step[1], step[2])], [marked])[1] AS marked
    FROM bracketed, rules),
denoised AS (
    SELECT original,
           array_to_string([word FOR word IN regexp_extract_all(marked, '[^<>]+')
                            IF NOT regexp_full_match(word, '[0-9a-f]{12,}|amp|quot|nbsp|[0-9]{1,2}(st|nd|rd|th)')
                               AND NOT (length(word) >= 8 AND word GLOB '*[a-z]*' AND word GLOB '*[0-9]*')],
                           ' ') AS text
    FROM rewritten),
worded AS (
    SELECT original,
           [word FOR word IN string_split(regexp_replace(text, '\b(year|month|week|day)s? old\b', '', 'g'), ' ')
            IF NOT regexp_full_match(word, '[0-9]*|[a-z]')] AS words
    FROM denoised)
SELECT original,
       coalesce(array_to_string([word FOR word, i IN words IF i < 3 OR word <> words[i - 1] OR word <> words[i - 2]],
                                ' '), '') AS piece
FROM worded
