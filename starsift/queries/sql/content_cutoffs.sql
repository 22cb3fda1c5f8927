-- The percentiles of all reviewed products of each category, read off the sorted values.
SELECT category_name,
       list_sort(list(review_count))[(75 * count(*) + 99) // 100] AS reviews_p75,
       list_sort(list(low_rating_ratio))[(75 * count(*) + 99) // 100] AS low_p75,
       list_sort(list(low_rating_ratio))[(90 * count(*) + 99) // 100] AS low_p90,
       list_sort(list(helpful_vote_presence_ratio))[(75 * count(*) + 99) // 100] AS voted_p75,
       list_sort(list(average_rating))[(25 * count(*) + 99) // 100] AS rating_p25
FROM product_measures
GROUP BY ALL
