-- One row per recorded plan with its query.
SELECT p.instance_id, p.database_id, p.query_id, p.plan_id, q.query_text_id, q.query_sql_text,
       q.query_hash, q.last_execution_time AS query_last_execution_time, p.query_plan,
       p.is_forced_plan, p.count_executions, p.avg_duration, p.avg_cpu_time,
       p.first_execution_time, p.last_execution_time AS plan_last_execution_time
FROM store_plans p JOIN store_queries q USING (instance_id, database_id, query_id)
