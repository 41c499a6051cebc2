SELECT key, count(*) AS n_rows, CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM left_pairs GROUP BY key
