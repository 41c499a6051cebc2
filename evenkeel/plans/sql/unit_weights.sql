SELECT key, CAST(1 AS BIGINT) AS n FROM left_pairs
