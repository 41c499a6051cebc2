WITH c AS (SELECT key, count(*) AS n FROM left_pairs GROUP BY key),
t AS (SELECT key, n FROM c WHERE key IS NOT NULL ORDER BY n DESC, key LIMIT 1),
s AS (
  SELECT CAST(sum(n) AS BIGINT) AS n_rows,
         CAST(coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS BIGINT) AS n_null_key,
         count(key) AS n_keys
  FROM c
)
SELECT s.n_rows, s.n_null_key, s.n_keys, t.key AS top_key, t.n AS top_rows,
       CAST(t.n AS DOUBLE) / s.n_rows AS top_share,
       CAST(s.n_rows - s.n_null_key AS DOUBLE) / s.n_keys AS mean_rows_per_key
FROM s, t
