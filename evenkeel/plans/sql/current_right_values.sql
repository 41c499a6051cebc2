SELECT DISTINCT r.key, r.version, r.value, r.updated_at
FROM right_pairs r
JOIN (SELECT key, max(version) AS v FROM right_pairs WHERE key IS NOT NULL GROUP BY key) m
  ON r.key = m.key AND r.version = m.v
