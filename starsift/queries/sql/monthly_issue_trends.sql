WITH counted AS (
    SELECT date_trunc('month', review_date)::DATE AS review_month, b.bucket_name, business_label,
           count(*) AS review_count, count(*) FILTER (rating < 3) AS dissatisfaction_review_count,
           count(m.review_number) FILTER (rating < 3) AS matched_review_count
    FROM rule_texts r
    JOIN issue_buckets b ON true
    LEFT JOIN all_review_buckets m ON m.review_number = r.review_number AND m.bucket_name = b.bucket_name
    GROUP BY ALL)
SELECT *, matched_review_count / review_count AS issue_rate,
       matched_review_count / nullif(dissatisfaction_review_count, 0) AS share_of_dissatisfaction,
       review_count >= 1000 AS is_trend_analysis_eligible,
       if(review_count >= 1000, avg(matched_review_count / review_count) OVER recent, NULL)
           AS issue_rate_3_month_moving_average
FROM counted
WINDOW recent AS (PARTITION BY bucket_name, review_count >= 1000 ORDER BY review_month NULLS FIRST ROWS 2 PRECEDING)
