SELECT key, count(*) AS n_rows, count(amount_cents) AS n_amounts,
       CAST(sum(amount_cents) AS BIGINT) AS sum_cents, min(amount_cents) AS min_cents,
       max(amount_cents) AS max_cents, avg(amount_cents) AS avg_cents
FROM left_pairs GROUP BY key
