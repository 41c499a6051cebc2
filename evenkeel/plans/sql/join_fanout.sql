SELECT l.key, l.n AS left_rows, r.n AS right_rows, l.n * r.n AS out_rows
FROM (SELECT key, count(*) AS n FROM left_pairs WHERE key IS NOT NULL GROUP BY key) l
JOIN (SELECT key, count(*) AS n FROM right_pairs WHERE key IS NOT NULL GROUP BY key) r ON l.key = r.key
