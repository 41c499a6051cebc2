SELECT key, CAST((rec_id // 10) % 10 AS INTEGER) AS salt, count(*) AS n_rows,
       CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM left_pairs GROUP BY 1, 2
