-- Each batch handle's share of an instance's CPU over the span.
WITH qdistinct AS (SELECT DISTINCT * FROM query_stats),
qlag AS (
  SELECT *, lag(captured_at) OVER s AS p_at,
         lag(execution_count) OVER s AS p1, lag(total_worker_time) OVER s AS p2,
         lag(total_elapsed_time) OVER s AS p3, lag(total_logical_reads) OVER s AS p4,
         lag(total_rows) OVER s AS p5
  FROM qdistinct WINDOW s AS (PARTITION BY instance_id, plan_handle, statement_start_offset,
                              statement_end_offset, creation_time ORDER BY captured_at)
),
qr AS (
  SELECT *, coalesce(execution_count < p1 OR total_worker_time < p2 OR total_elapsed_time < p3
                     OR total_logical_reads < p4 OR total_rows < p5, false) AS r
  FROM qlag WHERE p_at IS NOT NULL
),
qd AS (
  SELECT instance_id, sql_handle, plan_handle, statement_start_offset, statement_end_offset,
         creation_time, p_at AS interval_start, captured_at AS interval_end,
         CASE WHEN r THEN execution_count ELSE execution_count - p1 END AS executions,
         CASE WHEN r THEN total_worker_time ELSE total_worker_time - p2 END AS worker_time,
         CASE WHEN r THEN total_elapsed_time ELSE total_elapsed_time - p3 END AS elapsed_time,
         CASE WHEN r THEN total_logical_reads ELSE total_logical_reads - p4 END AS logical_reads,
         CASE WHEN r THEN total_rows ELSE total_rows - p5 END AS rows_returned
  FROM qr
),
per AS (SELECT instance_id, sql_handle, CAST(sum(worker_time) AS BIGINT) AS worker_time FROM qd GROUP BY ALL)
SELECT instance_id, sql_handle, worker_time,
       CASE WHEN sum(worker_time) OVER (PARTITION BY instance_id) <> 0
            THEN 100.0 * worker_time / sum(worker_time) OVER (PARTITION BY instance_id) END AS share_pct
FROM per
