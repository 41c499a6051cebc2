SELECT * FROM left_pairs
