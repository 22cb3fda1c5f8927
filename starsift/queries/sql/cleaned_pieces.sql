-- The reviews of the usable documents after cleaning, numbered among those that are not empty.
WITH pieces AS (
    SELECT document_id, unnest(parts) AS original, generate_subscripts(parts, 1) AS original_place
    FROM (SELECT document_id, string_split(aggregated_text, ' review_boundary ') AS parts
          FROM measured_documents WHERE is_usable))
SELECT document_id, piece, row_number() OVER (PARTITION BY document_id ORDER BY original_place) AS place,
       count(*) OVER (PARTITION BY document_id) AS n,
       n <= 140 OR place <= 40 OR place > n - 40 OR place - 1 BETWEEN n // 2 - 20 AND n // 2 + 19 AS is_kept
FROM pieces JOIN cleaned_texts USING (original)
WHERE piece <> ''
