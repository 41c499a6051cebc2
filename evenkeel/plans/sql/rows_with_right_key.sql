SELECT * FROM left_pairs WHERE key IN (SELECT key FROM right_pairs)
