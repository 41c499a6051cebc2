WITH p AS (
  SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM kv_lines
), t AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS k FROM p
), good AS (
  SELECT feed, file_name, line_no, k AS key, f[2] AS value FROM t WHERE k IS NOT NULL AND len(f) >= 2
)
SELECT key,
       CAST(CASE WHEN key BETWEEN 9500000 AND 9500084 AND (key - 9500000) % 12 = 0 THEN (key - 9500000) // 12
                 ELSE ((key % 12) + 12) % 12 END AS INTEGER) AS pid,
       count(*) AS n, list_sort(list(value)) AS vals
FROM good WHERE feed = 'left' GROUP BY key
