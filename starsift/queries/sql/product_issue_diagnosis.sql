WITH complaints AS (
    SELECT review_number, parent_asin, product_title, p.issue_priority_level,
           count(*) OVER (PARTITION BY parent_asin) AS own, count(*) OVER () AS everyone
    FROM rule_texts JOIN product_issue_priority p USING (parent_asin)
    WHERE category_name = 'Electronics' AND rating < 3),
counted AS (
    SELECT parent_asin, bucket_name, product_title, issue_priority_level, own, everyone, count(*) AS hits
    FROM complaints JOIN all_review_buckets USING (review_number)
    GROUP BY ALL),
compared AS (
    SELECT *, (sum(hits) OVER (PARTITION BY bucket_name) - hits) / nullif(everyone - own, 0) AS peers FROM counted)
SELECT parent_asin, bucket_name, product_title, issue_priority_level, business_label, hits AS matched_review_count,
       own AS dissatisfaction_review_count, hits / own AS issue_ratio, peers AS peer_issue_ratio,
       (hits / own + 0.000001) / (peers + 0.000001) AS lift_vs_peers,
       (row_number() OVER (PARTITION BY parent_asin ORDER BY hits DESC, bucket_name))::INT AS issue_rank
FROM compared JOIN issue_buckets USING (bucket_name)
WHERE hits >= 2
