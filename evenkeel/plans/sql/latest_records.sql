SELECT key, CAST(row_number() OVER w AS INT) AS pos, rec_id, event_time, value, amount_cents
FROM (SELECT DISTINCT * FROM left_pairs)
WINDOW w AS (PARTITION BY key ORDER BY event_time DESC, rec_id DESC)
QUALIFY pos <= 10
