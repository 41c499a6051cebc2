WITH records AS (SELECT DISTINCT * FROM left_pairs WHERE key IS NOT NULL),
gaps AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE, true) AS opens
  FROM records WINDOW w AS (PARTITION BY key ORDER BY event_time, rec_id)
),
numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY key ORDER BY event_time, rec_id ROWS UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT key, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_records, sum(amount_cents) AS total_cents
FROM numbered GROUP BY key, session
