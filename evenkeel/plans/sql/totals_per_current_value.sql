WITH cur AS (
  SELECT DISTINCT r.key, r.value FROM right_pairs r
  JOIN (SELECT key, max(version) AS v FROM right_pairs WHERE key IS NOT NULL GROUP BY key) m
    ON r.key = m.key AND r.version = m.v
), d AS (SELECT DISTINCT * FROM left_pairs)
SELECT c.value AS right_value, count(*) AS n_records, CAST(sum(d.amount_cents) AS BIGINT) AS total_cents
FROM d LEFT JOIN cur c ON d.key = c.key GROUP BY 1
