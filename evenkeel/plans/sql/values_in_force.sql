SELECT r.rec_id, r.key, r.event_time, r.value AS left_value, best.version AS right_version, best.value AS right_value
FROM (SELECT DISTINCT * FROM left_pairs) r
LEFT JOIN LATERAL (
  SELECT version, value FROM right_pairs p
  WHERE p.key = r.key AND p.updated_at <= r.event_time
  ORDER BY version DESC LIMIT 1
) best ON true
