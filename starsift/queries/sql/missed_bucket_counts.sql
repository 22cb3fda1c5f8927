SELECT missed_bucket_name, count(*) AS missed_count
FROM miss_labels
WHERE upper(is_missed_match) = 'TRUE'
GROUP BY ALL
