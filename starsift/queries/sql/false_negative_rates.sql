SELECT cohort_role, count(*) AS reviewed_count, count(*) FILTER (upper(is_missed_match) = 'TRUE') AS missed_match_count,
       missed_match_count / reviewed_count AS estimated_false_negative_rate
FROM miss_labels
WHERE upper(is_missed_match) IN ('TRUE', 'FALSE')
GROUP BY cohort_role
