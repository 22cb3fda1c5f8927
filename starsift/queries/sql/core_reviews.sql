SELECT category_name, asin, parent_asin, user_id, rating, helpful_vote, verified_purchase,
       title AS review_title, text AS review_text, timestamp_ms AS review_timestamp_ms,
       CASE WHEN timestamp_ms BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(timestamp_ms) END AS review_timestamp_utc,
       review_timestamp_utc::DATE AS review_date,
       date_trunc('month', review_date)::DATE AS review_month
FROM raw_reviews
