SELECT count(*) AS n, key FROM left_pairs GROUP BY key
