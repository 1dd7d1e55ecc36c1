-- Data and log MB by database, by instance and over the fleet.
WITH names AS (
  SELECT instance_id, database_id, arg_max(name, captured_at) AS database_name
  FROM server_databases GROUP BY ALL
),
r AS (
  SELECT instance_id, database_id, count(*) AS files,
         sum(CASE WHEN type_desc = 'ROWS' THEN CAST(size AS BIGINT) ELSE 0 END) AS dp,
         sum(CASE WHEN type_desc = 'LOG' THEN CAST(size AS BIGINT) ELSE 0 END) AS lp
  FROM master_files GROUP BY ROLLUP (instance_id, database_id)
)
SELECT r.instance_id, r.database_id, n.database_name, r.files,
       CAST(CAST((r.dp * 100 + 64) // 128 AS DECIMAL(22,0)) / 100 AS DECIMAL(20,2)) AS data_mb,
       CAST(CAST((r.lp * 100 + 64) // 128 AS DECIMAL(22,0)) / 100 AS DECIMAL(20,2)) AS log_mb
FROM r LEFT JOIN names n ON n.instance_id = r.instance_id AND n.database_id = r.database_id
