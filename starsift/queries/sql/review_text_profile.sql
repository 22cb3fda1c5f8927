SELECT category_name, count(*) AS review_count,
       count(*) FILTER (size = 0) AS blank_review_text_count,
       count(*) FILTER (size > 0) AS non_blank_review_text_count,
       count(*) FILTER (size BETWEEN 1 AND 20) AS very_short_review_count,
       count(*) FILTER (size BETWEEN 21 AND 50) AS short_review_count,
       count(*) FILTER (size > 1000) AS long_review_count,
       count(*) FILTER (size >= 30) AS review_text_30_plus_count,
       count(*) FILTER (size >= 50) AS review_text_50_plus_count,
       count(*) FILTER (size >= 100) AS review_text_100_plus_count,
       count(*) FILTER (NOT regexp_matches(body, '[A-Za-z]')) AS no_alphabetic_character_count,
       count(*) FILTER (regexp_matches(body, '[A-Za-z]{3}')) AS alphabetic_word_pattern_count,
       count(*) FILTER (NOT regexp_matches(body, '[A-Za-z0-9]')) AS symbol_only_or_empty_count,
       count(*) FILTER (regexp_matches(body, 'https?://')) AS url_present_count,
       avg(size) AS average_review_text_length, max(size)::INT AS max_review_text_length
FROM stripped_reviews
GROUP BY ALL
