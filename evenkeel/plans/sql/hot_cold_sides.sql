SELECT rec_id, key, CASE WHEN key IN (9500000, 77) THEN 'hot' ELSE 'cold' END AS side FROM left_pairs
