WITH priced AS (
    SELECT category_name, parent_asin, price_amount,
           100 * count(*) OVER (PARTITION BY category_name ORDER BY price_amount)
               // count(*) OVER (PARTITION BY category_name) AS reached
    FROM review_indicators
    WHERE has_usable_price),
ends AS (
    SELECT category_name,
           [min(price_amount) FILTER (reached >= 25), min(price_amount) FILTER (reached >= 50),
            min(price_amount) FILTER (reached >= 75), min(price_amount) FILTER (reached >= 95)] AS band_ends
    FROM priced
    GROUP BY ALL)
SELECT category_name, parent_asin, price_amount, count(*) AS review_count,
       ['Budget', 'Lower mid', 'Upper mid', 'Premium', 'Very premium'][price_band_order] AS price_band, price_band_order
FROM (SELECT *, 1 + len([cut FOR cut IN band_ends IF cut < price_amount])::INT AS price_band_order
      FROM priced JOIN ends USING (category_name))
GROUP BY ALL
