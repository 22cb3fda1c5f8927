-- The percentiles of each category's well-reviewed products, read off the sorted values.
SELECT category_name,
       list_sort(list(review_count))[(75 * count(*) + 99) // 100] AS review_count_p75,
       list_sort(list(low_rating_ratio))[(75 * count(*) + 99) // 100] AS low_rating_ratio_p75,
       list_sort(list(low_rating_ratio))[(90 * count(*) + 99) // 100] AS low_rating_ratio_p90,
       list_sort(list(one_star_ratio))[(75 * count(*) + 99) // 100] AS one_star_ratio_p75,
       list_sort(list(helpful_vote_presence_ratio))[(75 * count(*) + 99) // 100] AS helpful_vote_presence_ratio_p75,
       list_sort(list(average_rating))[(10 * count(*) + 99) // 100] AS average_rating_p10,
       list_sort(list(average_rating))[(25 * count(*) + 99) // 100] AS average_rating_p25
FROM product_measures
WHERE review_count >= 250
GROUP BY ALL
