SELECT key, n, row_number() OVER (ORDER BY n DESC, key ASC NULLS LAST) AS rank
FROM (SELECT key, count(*) AS n FROM left_pairs GROUP BY key)
