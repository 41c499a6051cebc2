SELECT key, version, value, CAST(s AS INTEGER) AS salt FROM right_pairs, range(100) t(s)
