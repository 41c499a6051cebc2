WITH t AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM t, range(1, len(toks) + 1) r(i)
