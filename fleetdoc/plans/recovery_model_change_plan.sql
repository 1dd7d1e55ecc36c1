-- Per online user database at its instance's latest capture: drift, log file, backup paths.
WITH last AS (SELECT instance_id, max(captured_at) AS captured_at FROM server_databases GROUP BY ALL),
stamp AS (SELECT strftime(max(captured_at), '%Y-%m-%d_%H-%M-%S') AS s FROM server_databases),
d AS (SELECT DISTINCT s.instance_id, s.database_id, s.name, s.state_desc, s.recovery_model_desc
      FROM server_databases s JOIN last USING (instance_id, captured_at)
      WHERE s.database_id > 4 AND s.state_desc = 'ONLINE'),
logs AS (SELECT instance_id, database_id, arg_min(name, file_id) AS log_file_name
         FROM master_files WHERE type_desc = 'LOG' GROUP BY ALL),
labels AS (SELECT * FROM (VALUES ('BeforeChange'), ('Final')) v(label))
SELECT d.instance_id, d.database_id, d.name AS database_name, d.recovery_model_desc,
       'SIMPLE' AS target_model,
       d.recovery_model_desc IS NOT NULL AND d.recovery_model_desc <> 'SIMPLE' AS needs_change,
       l.log_file_name, labels.label,
       '/backups/' || d.name || '_' || labels.label || '_' || stamp.s || '.bak' AS backup_path
FROM d LEFT JOIN logs l USING (instance_id, database_id) CROSS JOIN labels CROSS JOIN stamp
