WITH cur AS (
  SELECT DISTINCT r.key, r.version, r.value FROM right_pairs r
  JOIN (SELECT key, max(version) AS v FROM right_pairs WHERE key IS NOT NULL GROUP BY key) m
    ON r.key = m.key AND r.version = m.v
)
SELECT l.key, l.rec_id, l.value AS left_value, c.version AS right_version, c.value AS right_value
FROM left_pairs l LEFT JOIN cur c ON l.key = c.key
