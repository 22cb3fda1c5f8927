-- Every word of the clipped documents, with its review and its place in the document.
SELECT document_id, review_index, word,
       row_number() OVER (PARTITION BY document_id ORDER BY review_index, word_index) AS place
FROM (SELECT document_id, review_index, unnest(words) AS word, generate_subscripts(words, 1) AS word_index
      FROM (SELECT document_id, string_split(piece, ' ') AS words,
                   row_number() OVER (PARTITION BY document_id ORDER BY place)::INT AS review_index
            FROM cleaned_pieces WHERE is_kept))
