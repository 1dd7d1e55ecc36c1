-- Databases with no log file or several.
WITH names AS (
  SELECT instance_id, database_id, arg_max(name, captured_at) AS database_name
  FROM server_databases GROUP BY ALL
),
logs AS (SELECT instance_id, database_id, count(*) AS n FROM master_files WHERE type_desc = 'LOG' GROUP BY ALL)
SELECT n.instance_id, n.database_id, n.database_name, CAST(coalesce(l.n, 0) AS BIGINT) AS log_files,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'NO_LOG' ELSE 'MULTIPLE_LOGS' END AS finding
FROM names n LEFT JOIN logs l USING (instance_id, database_id)
WHERE coalesce(l.n, 0) = 0 OR l.n > 1
