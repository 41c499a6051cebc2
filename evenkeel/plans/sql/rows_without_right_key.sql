SELECT * FROM left_pairs l WHERE NOT EXISTS (SELECT 1 FROM right_pairs r WHERE r.key = l.key)
