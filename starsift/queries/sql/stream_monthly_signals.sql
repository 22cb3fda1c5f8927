SELECT category_name, review_month, review_count, average_rating, low_rating_ratio, high_rating_ratio, long_review_ratio
FROM monthly_category_signals
