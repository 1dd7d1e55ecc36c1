-- Intervals where signal wait is over 25 percent of non-benign wait.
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
per AS (SELECT instance_id, interval_end, CAST(sum(wait_time_delta_ms) AS BIGINT) AS wait_time_ms,
               CAST(sum(signal_wait_delta_ms) AS BIGINT) AS signal_wait_time_ms
        FROM wd GROUP BY ALL)
SELECT *, CASE WHEN wait_time_ms <> 0 THEN 100.0 * signal_wait_time_ms / wait_time_ms END AS signal_pct
FROM per WHERE CASE WHEN wait_time_ms <> 0 THEN 100.0 * signal_wait_time_ms / wait_time_ms END > 25
