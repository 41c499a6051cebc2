WITH numbered AS (
  SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY value, rec_id) - 1 AS pos FROM left_pairs WHERE value IS NOT NULL
)
SELECT key, pos // 100 + 1 AS piece, list(value ORDER BY value) AS vals FROM numbered GROUP BY 1, 2
