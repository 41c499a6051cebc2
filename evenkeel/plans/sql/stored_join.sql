WITH latest AS (
  SELECT DISTINCT key, version, value, updated_at FROM right_pairs WHERE key IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY key ORDER BY version DESC) = 1
)
SELECT rec_id, l.key, l.value AS left_value, version AS right_version, r.value AS right_value,
       greatest(CAST(ingest_time AS DATE), CAST(updated_at AS DATE)) AS changed_on
FROM (SELECT DISTINCT * FROM left_pairs) l LEFT JOIN latest r ON l.key = r.key
