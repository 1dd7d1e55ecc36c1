-- Queries whose slowest executed plan is over twice as slow as their fastest.
WITH ran AS (SELECT * FROM store_plans WHERE count_executions > 0 AND avg_duration IS NOT NULL),
per AS (
  SELECT instance_id, database_id, query_id, count(*) AS plans,
         arg_min(plan_id, (avg_duration, plan_id)) AS best_plan_id, min(avg_duration) AS best_avg_duration,
         arg_min(last_execution_time, (avg_duration, plan_id)) AS best_last,
         arg_max(plan_id, (avg_duration, -plan_id)) AS worst_plan_id, max(avg_duration) AS worst_avg_duration,
         arg_max(last_execution_time, (avg_duration, -plan_id)) AS worst_last
  FROM ran GROUP BY ALL
)
SELECT p.instance_id, p.database_id, p.query_id, q.query_sql_text, p.best_plan_id, p.best_avg_duration,
       p.worst_plan_id, p.worst_avg_duration,
       CASE WHEN p.best_avg_duration <> 0 THEN p.worst_avg_duration / p.best_avg_duration END AS ratio,
       p.worst_last > p.best_last AS regressed
FROM per p LEFT JOIN store_queries q USING (instance_id, database_id, query_id)
WHERE p.plans >= 2 AND CASE WHEN p.best_avg_duration <> 0 THEN p.worst_avg_duration / p.best_avg_duration END > 2
