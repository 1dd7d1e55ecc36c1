-- Forced plans that are not the fastest plan of their query.
WITH best AS (SELECT instance_id, database_id, query_id, arg_min(plan_id, (avg_duration, plan_id)) AS best_plan_id,
                     min(avg_duration) AS best_avg_duration
              FROM store_plans WHERE avg_duration IS NOT NULL GROUP BY ALL)
SELECT p.instance_id, p.database_id, p.query_id, p.plan_id, p.avg_duration, b.best_plan_id, b.best_avg_duration
FROM store_plans p JOIN best b USING (instance_id, database_id, query_id)
WHERE p.is_forced_plan AND p.avg_duration > b.best_avg_duration
