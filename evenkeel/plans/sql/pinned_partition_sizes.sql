SELECT CAST(r.pid AS INTEGER) AS pid, coalesce(c.n, 0) AS n
FROM range(12) r(pid)
LEFT JOIN (
  SELECT CASE
           WHEN key IS NULL THEN 0
           WHEN key BETWEEN 9500000 AND 9500084 AND (key - 9500000) % 12 = 0 THEN (key - 9500000) // 12
           ELSE ((key % 12) + 12) % 12
         END AS pid,
         count(*) AS n
  FROM left_pairs GROUP BY 1
) c ON c.pid = r.pid
