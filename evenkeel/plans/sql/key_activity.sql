WITH records AS (SELECT DISTINCT * FROM left_pairs),
counts AS (SELECT key, value, count(*) AS n FROM records WHERE value IS NOT NULL GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY n DESC, value) AS pos, count(*) OVER (PARTITION BY key) AS n_values FROM counts)
SELECT r.key, r.n_records, coalesce(n_values, 0) AS n_values, top.value AS top_value, coalesce(top.n, 0) AS top_records, median_cents
FROM (SELECT key, count(*) AS n_records, median(amount_cents) AS median_cents FROM records GROUP BY key) r
LEFT JOIN top ON top.key IS NOT DISTINCT FROM r.key AND pos = 1
