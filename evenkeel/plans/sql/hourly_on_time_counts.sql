SELECT date_trunc('hour', event_time) AS window_start, key, count(*) AS n_records
FROM (SELECT DISTINCT * FROM left_pairs)
WHERE ingest_time <= event_time + INTERVAL 2 HOUR
GROUP BY 1, 2
