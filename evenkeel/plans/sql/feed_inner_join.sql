WITH p AS (
  SELECT *, CASE WHEN regexp_replace(line, ',+$', '') = '' THEN CAST([] AS VARCHAR[])
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM kv_lines
), t AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS k FROM p
), good AS (
  SELECT feed, file_name, line_no, k AS key, f[2] AS value FROM t WHERE k IS NOT NULL AND len(f) >= 2
)
SELECT l.key, l.value AS left_value, r.value AS right_value
FROM good l JOIN good r ON l.key = r.key WHERE l.feed = 'left' AND r.feed = 'right'
