-- Changes of state, recovery model or name between captures of a database.
WITH r AS (SELECT DISTINCT instance_id, database_id, captured_at, state_desc, recovery_model_desc, name
           FROM server_databases),
l AS (SELECT *, row_number() OVER s AS seq, lag(state_desc) OVER s AS p_state,
             lag(recovery_model_desc) OVER s AS p_model, lag(name) OVER s AS p_name
      FROM r WINDOW s AS (PARTITION BY instance_id, database_id ORDER BY captured_at))
SELECT instance_id, database_id, captured_at, 'state_desc' AS attribute, p_state AS old_value, state_desc AS new_value
FROM l WHERE seq > 1 AND state_desc IS DISTINCT FROM p_state
UNION ALL
SELECT instance_id, database_id, captured_at, 'recovery_model_desc', p_model, recovery_model_desc
FROM l WHERE seq > 1 AND recovery_model_desc IS DISTINCT FROM p_model
UNION ALL
SELECT instance_id, database_id, captured_at, 'name', p_name, name
FROM l WHERE seq > 1 AND name IS DISTINCT FROM p_name
