SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, key, n
FROM (SELECT key, count(*) AS n FROM left_pairs WHERE key IS NOT NULL GROUP BY key)
ORDER BY n DESC, key
LIMIT 2
