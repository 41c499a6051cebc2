SELECT key, count(*) AS n_rows,
       coalesce(list_sort(list(value) FILTER (WHERE value IS NOT NULL)), CAST([] AS VARCHAR[])) AS vals
FROM left_pairs GROUP BY key
