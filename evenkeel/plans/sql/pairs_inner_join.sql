SELECT l.key, l.rec_id, l.value AS left_value, r.version, r.value AS right_value
FROM left_pairs l JOIN right_pairs r ON l.key = r.key
