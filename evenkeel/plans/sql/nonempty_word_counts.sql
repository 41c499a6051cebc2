WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT w AS word, count(*) AS n FROM (SELECT unnest(toks) AS w FROM t) WHERE w <> '' GROUP BY w
