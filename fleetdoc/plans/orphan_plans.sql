-- Plans whose query is gone from the query store.
SELECT p.instance_id, p.database_id, p.plan_id, p.query_id, p.count_executions, p.last_execution_time
FROM store_plans p
WHERE NOT EXISTS (SELECT 1 FROM store_queries q WHERE q.instance_id = p.instance_id
                  AND q.database_id = p.database_id AND q.query_id = p.query_id)
