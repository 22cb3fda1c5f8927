-- Every review of the text foundation, numbered, with the text and the title that the issue rules read.
SELECT row_number() OVER () AS review_number, f.*, lower(coalesce(product_title_clean, 'ASIN ' || parent_asin)) AS title,
       coalesce(array_to_string([word FOR word IN string_split(piece, ' ') IF NOT list_contains(left_out, word)], ' '),
                '') AS rule_text
FROM text_foundation f
JOIN cleaned_texts ON original = review_text_for_modeling,
     (SELECT coalesce(list(token), []) AS left_out
      FROM token_lists WHERE list_name IN ('remedy', 'delivery', 'evaluative'))
