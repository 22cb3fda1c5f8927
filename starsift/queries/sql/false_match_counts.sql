SELECT bucket_name, error_type, count(*) AS error_count
FROM match_labels
WHERE upper(is_valid_match) = 'FALSE'
GROUP BY ALL
