-- Online user databases, at their latest capture, not in SIMPLE recovery.
WITH l AS (SELECT instance_id, database_id, arg_max(name, captured_at) AS database_name,
                  arg_max(state_desc, captured_at) AS state_desc,
                  arg_max(recovery_model_desc, captured_at) AS recovery_model_desc,
                  max(captured_at) AS captured_at
           FROM server_databases GROUP BY ALL)
SELECT l.instance_id, l.database_id, d.name AS database_name, d.recovery_model_desc, 'SIMPLE' AS target_model
FROM (SELECT DISTINCT instance_id, database_id, captured_at FROM l) l
JOIN (SELECT DISTINCT instance_id, database_id, captured_at, name, state_desc, recovery_model_desc
      FROM server_databases) d USING (instance_id, database_id, captured_at)
WHERE d.database_id > 4 AND d.state_desc = 'ONLINE' AND d.recovery_model_desc IS NOT NULL
  AND d.recovery_model_desc <> 'SIMPLE'
