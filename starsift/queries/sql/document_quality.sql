SELECT metric, value
FROM (SELECT count(*) AS document_count, count(*) - count(DISTINCT document_id) AS repeated_document_id_count,
             count(*) - count(*) FILTER (trim(aggregated_text) <> '') AS blank_text_count,
             count(*) - count(price_band) AS null_price_band_count,
             count(*) - count(issue_priority_level) AS null_issue_priority_level_count,
             count(*) - count(product_display_name) AS null_product_display_name_count,
             count(*) FILTER (regexp_matches(aggregated_text, '&[A-Za-z]+;')) AS html_entity_count,
             count(*) FILTER (strlen(aggregated_text) > length(aggregated_text)) AS non_ascii_count,
             count(*) FILTER (aggregated_text LIKE '%  %') AS double_space_count
      FROM review_documents)
UNPIVOT (value FOR metric IN (COLUMNS(*)))
