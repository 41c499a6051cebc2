WITH c AS (
  SELECT date_trunc('hour', event_time) AS window_start, key, count(*) AS n
  FROM (SELECT DISTINCT * FROM left_pairs)
  WHERE ingest_time <= event_time + INTERVAL 2 HOUR
  GROUP BY 1, 2
), t AS (SELECT window_start, sum(n) AS total FROM c GROUP BY 1),
r AS (
  SELECT window_start, key, n, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, key) AS rn
  FROM c WHERE key IS NOT NULL
)
SELECT r.window_start, r.key, r.n AS n_records, CAST(r.n AS DOUBLE) / t.total AS share
FROM r JOIN t ON r.window_start = t.window_start WHERE rn = 1
