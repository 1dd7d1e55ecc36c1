-- One row per instance: databases, size, restarts, top wait, slowest write, costliest plan.
WITH wdistinct AS (SELECT DISTINCT * FROM wait_stats WHERE wait_type IS NOT NULL AND wait_type NOT IN ('BROKER_TASK_STOP','BROKER_TO_FLUSH','CLR_AUTO_EVENT','CLR_MANUAL_EVENT','CLR_SEMAPHORE','DISPATCHER_QUEUE_SEMAPHORE','FT_IFTS_SCHEDULER_IDLE_WAIT','LAZYWRITER_SLEEP','LOGMGR_QUEUE','REQUEST_FOR_DEADLOCK_SEARCH','RESOURCE_QUEUE','SLEEP_SYSTEMTASK','SLEEP_TASK','SQLTRACE_BUFFER_FLUSH','WAITFOR','XE_DISPATCHER_JOIN','XE_DISPATCHER_WAIT','XE_TIMER_EVENT')),
wlag AS (
  SELECT *, lag(captured_at) OVER s AS p_at, lag(sqlserver_start_time) OVER s AS p_start,
         lag(waiting_tasks_count) OVER s AS p1, lag(wait_time_ms) OVER s AS p2,
         lag(signal_wait_time_ms) OVER s AS p3
  FROM wdistinct WINDOW s AS (PARTITION BY instance_id, wait_type ORDER BY captured_at)
),
wd AS (
  SELECT instance_id, wait_type, p_at AS interval_start, captured_at AS interval_end,
         CASE WHEN r THEN waiting_tasks_count ELSE waiting_tasks_count - p1 END AS waiting_tasks_delta,
         CASE WHEN r THEN wait_time_ms ELSE wait_time_ms - p2 END AS wait_time_delta_ms,
         CASE WHEN r THEN signal_wait_time_ms ELSE signal_wait_time_ms - p3 END AS signal_wait_delta_ms,
         r AS restarted
  FROM (SELECT *, coalesce(sqlserver_start_time <> p_start OR waiting_tasks_count < p1
                           OR wait_time_ms < p2 OR signal_wait_time_ms < p3, false) AS r
        FROM wlag WHERE p_at IS NOT NULL)
),
fdistinct AS (SELECT DISTINCT * FROM file_io_stats),
flag AS (
  SELECT *, lag(captured_at) OVER s AS p_at, lag(sqlserver_start_time) OVER s AS p_start,
         lag(num_of_reads) OVER s AS p1, lag(num_of_bytes_read) OVER s AS p2,
         lag(io_stall_read_ms) OVER s AS p3, lag(num_of_writes) OVER s AS p4,
         lag(num_of_bytes_written) OVER s AS p5, lag(io_stall_write_ms) OVER s AS p6
  FROM fdistinct WINDOW s AS (PARTITION BY instance_id, database_id, file_id ORDER BY captured_at)
),
fr AS (
  SELECT *, coalesce(sqlserver_start_time <> p_start OR num_of_reads < p1 OR num_of_bytes_read < p2
                     OR io_stall_read_ms < p3 OR num_of_writes < p4 OR num_of_bytes_written < p5
                     OR io_stall_write_ms < p6, false) AS r
  FROM flag WHERE p_at IS NOT NULL
),
fdd AS (
  SELECT instance_id, database_id, file_id, p_at AS interval_start, captured_at AS interval_end,
         CASE WHEN r THEN num_of_reads ELSE num_of_reads - p1 END AS reads,
         CASE WHEN r THEN num_of_bytes_read ELSE num_of_bytes_read - p2 END AS bytes_read,
         CASE WHEN r THEN io_stall_read_ms ELSE io_stall_read_ms - p3 END AS read_stall_ms,
         CASE WHEN r THEN num_of_writes ELSE num_of_writes - p4 END AS writes,
         CASE WHEN r THEN num_of_bytes_written ELSE num_of_bytes_written - p5 END AS bytes_written,
         CASE WHEN r THEN io_stall_write_ms ELSE io_stall_write_ms - p6 END AS write_stall_ms
  FROM fr
),
fd AS (
  SELECT *, CASE WHEN reads <> 0 THEN read_stall_ms // reads END AS read_latency_ms,
         CASE WHEN writes <> 0 THEN write_stall_ms // writes END AS write_latency_ms
  FROM fdd
),
qdistinct AS (SELECT DISTINCT * FROM query_stats),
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
lastcap AS (SELECT instance_id, max(captured_at) AS captured_at FROM server_databases GROUP BY ALL),
dbs AS (SELECT s.instance_id, count(DISTINCT s.database_id) AS databases
        FROM server_databases s JOIN lastcap USING (instance_id, captured_at) GROUP BY ALL),
size AS (SELECT instance_id, sum(CAST(size AS BIGINT)) AS pages FROM master_files GROUP BY ALL),
starts AS (SELECT instance_id, count(DISTINCT sqlserver_start_time) - 1 AS restarts
           FROM (SELECT instance_id, sqlserver_start_time FROM wait_stats
                 UNION ALL SELECT instance_id, sqlserver_start_time FROM file_io_stats) GROUP BY ALL),
wsum AS (SELECT instance_id, wait_type, sum(wait_time_delta_ms) AS t FROM wd GROUP BY ALL),
topw AS (SELECT instance_id, arg_min(wait_type, (-t, wait_type)) AS top_wait_type FROM wsum GROUP BY ALL),
lat AS (SELECT instance_id, max(write_latency_ms) AS max_write_latency_ms FROM fd GROUP BY ALL),
psum AS (SELECT instance_id, plan_handle, sum(worker_time) AS t FROM qd WHERE plan_handle IS NOT NULL GROUP BY ALL),
topp AS (SELECT instance_id, arg_min(plan_handle, (-t, plan_handle)) AS top_cpu_plan_handle FROM psum GROUP BY ALL),
inst AS (SELECT instance_id FROM server_databases UNION SELECT instance_id FROM master_files
         UNION SELECT instance_id FROM file_io_stats UNION SELECT instance_id FROM wait_stats
         UNION SELECT instance_id FROM query_stats)
SELECT i.instance_id, CAST(d.databases AS BIGINT) AS databases,
       CAST(CAST((s.pages * 100 + 64) // 128 AS DECIMAL(22,0)) / 100 AS DECIMAL(20,2)) AS size_mb,
       CAST(r.restarts AS BIGINT) AS restarts, w.top_wait_type, l.max_write_latency_ms, p.top_cpu_plan_handle
FROM inst i LEFT JOIN dbs d USING (instance_id) LEFT JOIN size s USING (instance_id)
LEFT JOIN starts r USING (instance_id) LEFT JOIN topw w USING (instance_id)
LEFT JOIN lat l USING (instance_id) LEFT JOIN topp p USING (instance_id)
WHERE i.instance_id IS NOT NULL
