SELECT *, if(review_count >= 5000, 'Very high',
             if(review_count >= 1000, 'High', if(review_count >= 250, 'Moderate', 'Low'))) AS product_sample_size_band
FROM product_measures
WHERE review_count >= 100
