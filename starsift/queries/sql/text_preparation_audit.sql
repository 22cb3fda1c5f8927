WITH sizes AS (
    SELECT c.sampled_review_count, unnest(['all', if(clipping_applied, 'clipped', 'unclipped')]) AS document_group,
           len(string_split(aggregated_text, ' ')) AS raw,
           coalesce((SELECT sum(len(string_split(piece, ' ')) + 1) - 1 FROM cleaned_pieces
                     WHERE document_id = c.document_id), 0) AS preclip,
           regexp_extract_all(clipped_text, '[^ ]+') AS w, regexp_extract_all(broad_text, '[^ ]+') AS tokens
    FROM clipped_documents c JOIN review_documents USING (document_id) JOIN modeling_texts USING (document_id))
SELECT document_group, count(*) AS document_count, sum(sampled_review_count)::BIGINT AS total_sampled_reviews,
       avg(raw) AS average_raw_word_count, avg(preclip) AS average_preclip_word_count,
       avg(len(w)) AS average_postclip_word_count, avg(len(tokens)) AS average_token_count,
       count(*) FILTER (len(tokens) = 0) AS blank_count, count(*) FILTER (len(w) < 100) AS under_100_words_count,
       count(*) FILTER (len(tokens) < 50) AS under_50_tokens_count,
       count(*) FILTER (5 * preclip < 2 * raw) AS low_retention_count,
       count(*) FILTER (5 * list_unique(tokens) < len(tokens)) AS low_variety_count,
       count(*) FILTER (len([run FOR run IN list_zip(w, w[2:], w[3:], w[4:])
                             IF run[1] = run[2] AND run[1] = run[3] AND run[1] = run[4]]) > 0
                       ) AS repeated_sequence_count
FROM sizes
GROUP BY document_group
