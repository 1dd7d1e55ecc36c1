-- Builds on: wait_stats_deltas, file_io_deltas, query_stats_deltas
-- Wait, I/O and CPU by calendar day; an interval's amounts are shared out by time.
WITH amounts AS (
  SELECT instance_id, interval_start AS a, interval_end AS b, wait_time_delta_ms AS w, NULL AS r, NULL AS o, NULL AS c
  FROM wait_stats_deltas
  WHERE wait_type NOT IN ('BROKER_TASK_STOP', 'BROKER_TO_FLUSH', 'CLR_AUTO_EVENT', 'CLR_MANUAL_EVENT', 'CLR_SEMAPHORE',
    'DISPATCHER_QUEUE_SEMAPHORE', 'FT_IFTS_SCHEDULER_IDLE_WAIT', 'LAZYWRITER_SLEEP', 'LOGMGR_QUEUE',
    'REQUEST_FOR_DEADLOCK_SEARCH', 'RESOURCE_QUEUE', 'SLEEP_SYSTEMTASK', 'SLEEP_TASK', 'SQLTRACE_BUFFER_FLUSH', 'WAITFOR',
    'XE_DISPATCHER_JOIN', 'XE_DISPATCHER_WAIT', 'XE_TIMER_EVENT')
  UNION ALL SELECT instance_id, interval_start, interval_end, NULL, bytes_read, bytes_written, NULL FROM file_io_deltas
  UNION ALL SELECT instance_id, interval_start, interval_end, NULL, NULL, NULL, worker_time FROM query_stats_deltas
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS d FROM amounts
), parts AS (
  SELECT *, epoch_us(least(b, d + INTERVAL 1 DAY)) - epoch_us(greatest(a, d)) AS own, epoch_us(b) - epoch_us(a) AS whole
  FROM days
)
SELECT instance_id, CAST(d AS DATE) AS day, sum(CAST(w AS DOUBLE) * own / whole) AS wait_ms,
       sum(CAST(r AS DOUBLE) * own / whole) AS bytes_read, sum(CAST(o AS DOUBLE) * own / whole) AS bytes_written,
       sum(CAST(c AS DOUBLE) * own / whole) AS cpu_us
FROM parts WHERE own > 0 GROUP BY ALL
