WITH totals AS (
  SELECT key, count(*) AS n_records, sum(amount_cents) AS total_cents
  FROM (SELECT DISTINCT * FROM left_pairs) WHERE key IS NOT NULL GROUP BY key
),
latest AS (
  SELECT key, version, value FROM (SELECT DISTINCT key, version, value FROM right_pairs WHERE key IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY version DESC) = 1
)
SELECT coalesce(t.key, l.key) AS key, coalesce(n_records, 0) AS n_records, total_cents, version AS right_version, value AS right_value
FROM totals t FULL JOIN latest l ON t.key = l.key
