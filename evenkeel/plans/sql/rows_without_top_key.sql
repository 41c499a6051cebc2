SELECT * FROM left_pairs
WHERE key IS DISTINCT FROM (
  SELECT key FROM left_pairs WHERE key IS NOT NULL GROUP BY key ORDER BY count(*) DESC, key LIMIT 1
)
