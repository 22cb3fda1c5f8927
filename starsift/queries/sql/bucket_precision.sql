SELECT bucket_name, business_label, count(*) AS reviewed_count,
       count(*) FILTER (upper(is_valid_match) = 'TRUE') AS valid_count, valid_count / reviewed_count AS "precision",
       target_precision, coalesce("precision" >= target_precision, false) AS passes,
       if(passes, 'Keep as final', 'Tighten rule') AS action
FROM match_labels LEFT JOIN issue_buckets USING (bucket_name)
WHERE upper(is_valid_match) IN ('TRUE', 'FALSE')
GROUP BY bucket_name, business_label, target_precision
