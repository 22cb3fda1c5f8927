SELECT document_id, sentiment_cohort, price_band, issue_priority_level, sampled_review_count,
       count(piece)::INT AS clean_review_count, count(*) FILTER (is_kept)::INT AS kept_review_count,
       count(piece) > 140 AS clipping_applied,
       coalesce(string_agg(piece, ' review_boundary ' ORDER BY place) FILTER (is_kept), '') AS clipped_text
FROM measured_documents LEFT JOIN cleaned_pieces USING (document_id)
WHERE is_usable
GROUP BY ALL
