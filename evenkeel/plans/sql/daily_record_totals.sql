SELECT CAST(event_time AS DATE) AS day, key, count(*) AS n_records,
       CAST(sum(amount_cents) AS BIGINT) AS total_cents
FROM (SELECT DISTINCT * FROM left_pairs) GROUP BY 1, 2
