SELECT l.key, rec_id, l.value AS left_value, version, r.value AS right_value
FROM left_pairs l JOIN right_pairs r ON l.key = r.key WHERE version > 1
