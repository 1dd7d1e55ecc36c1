-- Plans per query with their spread.
SELECT instance_id, database_id, query_id, count(*) AS plans, CAST(sum(count_executions) AS BIGINT) AS executions,
       min(avg_duration) AS min_avg_duration, max(avg_duration) AS max_avg_duration,
       count(*) FILTER (WHERE is_forced_plan) AS forced_plans
FROM store_plans GROUP BY ALL
