SELECT bucket_name, count(*) AS pairs_threshold_1, count(*) FILTER (matched_review_count >= 2) AS pairs_threshold_2,
       count(*) FILTER (matched_review_count >= 3) AS pairs_threshold_3,
       pairs_threshold_1 - pairs_threshold_2 AS lost_pairs_from_threshold_2,
       lost_pairs_from_threshold_2 / pairs_threshold_1 AS lost_pair_ratio_from_threshold_2
FROM document_bucket_counts
GROUP BY bucket_name
