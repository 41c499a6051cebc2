SELECT 'null_key' AS "check", count(*) FILTER (WHERE key IS NULL) AS n_rows FROM left_pairs
UNION ALL SELECT 'null_value', count(*) FILTER (WHERE value IS NULL) FROM left_pairs
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount_cents IS NULL) FROM left_pairs
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amount_cents < 0) FROM left_pairs
UNION ALL SELECT 'repeated_delivery', count(*) - count(DISTINCT rec_id) FROM left_pairs
UNION ALL SELECT 'late_over_1h', count(*) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) FROM left_pairs
UNION ALL SELECT 'long_value', count(*) FILTER (WHERE length(value) > 1000) FROM left_pairs
