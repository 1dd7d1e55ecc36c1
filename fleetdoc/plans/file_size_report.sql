-- File sizes in MB and GB, rounded half up from the page count.
WITH names AS (
  SELECT instance_id, database_id, arg_max(name, captured_at) AS database_name
  FROM server_databases GROUP BY ALL
)
SELECT f.instance_id, f.database_id, n.database_name, f.name AS logical_name, f.physical_name,
       f.type_desc,
       CAST(CAST(((CAST(f.size AS BIGINT) * 100 + 64) // 128) AS DECIMAL(12,0)) / 100 AS DECIMAL(10,2)) AS size_mb,
       CAST(CAST(((CAST(f.size AS BIGINT) * 100 + 65536) // 131072) AS DECIMAL(12,0)) / 100 AS DECIMAL(10,2)) AS size_gb
FROM master_files f JOIN names n USING (instance_id, database_id)
ORDER BY f.instance_id, n.database_name NULLS FIRST, f.type_desc NULLS FIRST
