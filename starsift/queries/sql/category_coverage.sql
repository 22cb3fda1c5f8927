WITH scopes AS (
    SELECT category_name, total_review_count,
           max(review_count) FILTER (scope_name = 'general') AS general_analysis_review_count,
           max(review_count) FILTER (scope_name = 'text') AS text_analysis_review_count,
           max(review_count) FILTER (scope_name = 'price') AS price_analysis_review_count,
           max(review_count) FILTER (scope_name = 'content') AS content_analysis_review_count,
           max(ready_ratio) FILTER (scope_name = 'general') AS general_analysis_coverage_ratio,
           max(ready_ratio) FILTER (scope_name = 'text') AS text_analysis_coverage_ratio,
           max(ready_ratio) FILTER (scope_name = 'price') AS price_analysis_coverage_ratio,
           max(ready_ratio) FILTER (scope_name = 'content') AS content_analysis_coverage_ratio,
           max(verdict) FILTER (scope_name = 'general') AS general_analysis_coverage_level,
           max(verdict) FILTER (scope_name = 'text') AS text_analysis_coverage_level,
           max(verdict) FILTER (scope_name = 'price') AS price_analysis_coverage_level,
           max(verdict) FILTER (scope_name = 'content') AS content_analysis_coverage_level
    FROM (SELECT *, if(ready_ratio >= strong, 'Strong', if(ready_ratio >= usable, 'Usable', 'Limited')) AS verdict
          FROM analysis_scopes
          JOIN (VALUES ('general', 0.98, 0.95), ('text', 0.80, 0.65), ('price', 0.70, 0.50), ('content', 0.80, 0.50))
               AS limits(scope_name, strong, usable) USING (scope_name))
    GROUP BY ALL),
months AS (
    SELECT category_name, count(*) AS total_month_count,
           count(*) FILTER (is_trend_analysis_eligible) AS eligible_month_count,
           count(*) FILTER (is_high_confidence_trend_period) AS high_confidence_month_count,
           min(review_month) AS first_review_month, max(review_month) AS last_review_month
    FROM monthly_category_signals
    GROUP BY ALL)
SELECT * FROM scopes JOIN months USING (category_name)
