SELECT category_name, parent_asin, coalesce(product_title, 'ASIN ' || parent_asin) AS product_display_name,
       issue_priority_level, review_count, review_count_p75::DOUBLE AS review_count_p75,
       COLUMNS('^low_rating_ratio'), COLUMNS('^one_star_ratio'), COLUMNS('^helpful_vote'), COLUMNS('^average_rating'),
       if(review_count >= review_count_p75 AND low_rating_ratio >= low_rating_ratio_p90
              AND helpful_vote_presence_ratio >= helpful_vote_presence_ratio_p75,
          'Among the most reviewed, most disliked and most voted-on products of its category',
          'More low ratings and a lower average than three quarters of its category') AS business_basis
FROM product_issue_priority JOIN peer_cutoffs USING (category_name)
WHERE issue_priority_level <> 'Monitor'
