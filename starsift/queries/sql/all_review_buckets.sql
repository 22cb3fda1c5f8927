-- One row for each review of the text foundation and bucket that it matches.
SELECT review_number, bucket_name
FROM term_hits
GROUP BY ALL
HAVING bool_or(part = 'failure') AND bool_or(part = 'object') AND NOT bool_or(part = 'exclude')
