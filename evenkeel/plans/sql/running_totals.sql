SELECT rec_id, key, event_time, count(*) OVER w AS running_records, sum(amount_cents) OVER w AS running_cents
FROM (SELECT DISTINCT * FROM left_pairs)
WINDOW w AS (PARTITION BY key ORDER BY event_time, rec_id ROWS UNBOUNDED PRECEDING)
