SELECT DISTINCT * FROM left_pairs
