-- Applies each bucket's rule twice for every hit: to all hits of the review, and to all but this one.
WITH judged AS (
    SELECT review_number, bucket_name, own.term_role, own.phrase, own.later_phrase, list(other.part) AS parts,
           coalesce(list(other.part) FILTER (other.term_role <> own.term_role OR other.phrase <> own.phrase
                                             OR other.later_phrase IS DISTINCT FROM own.later_phrase), []) AS rest
    FROM term_hits own JOIN term_hits other USING (review_number, bucket_name)
    GROUP BY ALL),
verdicts AS (
    SELECT *, list_has_all(parts, ['failure', 'object']) AND NOT list_contains(parts, 'exclude') AS with_it,
           list_has_all(rest, ['failure', 'object']) AND NOT list_contains(rest, 'exclude') AS without_it
    FROM judged)
SELECT t.bucket_name, t.term_role, t.phrase, t.later_phrase, count(review_number) AS hit_review_count,
       count(*) FILTER (with_it) AS matched_review_count,
       count(*) FILTER (with_it AND NOT without_it) AS lost_match_count,
       count(*) FILTER (without_it AND NOT with_it) AS gained_match_count, count(review_number) = 0 AS is_dead
FROM (SELECT DISTINCT * FROM issue_terms) t
LEFT JOIN verdicts v
  ON v.bucket_name = t.bucket_name AND v.term_role = t.term_role AND v.phrase = t.phrase
 AND v.later_phrase IS NOT DISTINCT FROM t.later_phrase
GROUP BY ALL
