-- Builds on: wait_stats_deltas, file_io_deltas, query_stats_deltas
-- The file or statement with the largest share in what a diagnosed wait waits for.
WITH f AS (
  SELECT d.*, physical_name, type_desc FROM file_io_deltas d JOIN master_files USING (instance_id, database_id, file_id)
), best AS (
  SELECT DISTINCT ON (instance_id, interval_end, k) * FROM (
    SELECT instance_id, interval_end, 'log' AS k, database_id, file_id, physical_name, NULL AS plan_handle,
           NULL AS statement_start_offset, NULL AS statement_end_offset, write_stall_ms AS amount FROM f WHERE type_desc = 'LOG'
    UNION ALL SELECT instance_id, interval_end, 'data', database_id, file_id, physical_name, NULL, NULL, NULL, read_stall_ms
    FROM f WHERE type_desc = 'ROWS'
    UNION ALL SELECT instance_id, interval_end, 'cpu', NULL, NULL, NULL, plan_handle, statement_start_offset, statement_end_offset,
           worker_time FROM query_stats_deltas
    UNION ALL SELECT instance_id, interval_end, 'rows', NULL, NULL, NULL, plan_handle, statement_start_offset, statement_end_offset,
           rows_returned FROM query_stats_deltas
  ) WHERE amount > 0
  ORDER BY instance_id, interval_end, k, amount DESC, database_id, file_id, plan_handle, statement_start_offset, statement_end_offset
), w AS (
  SELECT *, CASE WHEN wait_type = 'WRITELOG' THEN 'log' WHEN starts_with(wait_type, 'PAGEIOLATCH_') THEN 'data'
                 WHEN wait_type IN ('CXPACKET', 'SOS_SCHEDULER_YIELD') THEN 'cpu' WHEN wait_type = 'ASYNC_NETWORK_IO' THEN 'rows' END AS k
  FROM wait_stats_deltas WHERE wait_time_delta_ms > 0
)
SELECT w.instance_id, w.interval_end, wait_type, wait_time_delta_ms,
       CASE wait_type WHEN 'WRITELOG' THEN 'Log write delay' WHEN 'CXPACKET' THEN 'Parallelism'
         WHEN 'SOS_SCHEDULER_YIELD' THEN 'CPU pressure' WHEN 'ASYNC_NETWORK_IO' THEN 'Network delay'
         ELSE 'Slow data-file reads' END AS meaning,
       database_id, file_id, physical_name, plan_handle, statement_start_offset, statement_end_offset, amount
FROM w LEFT JOIN best USING (instance_id, interval_end, k)
WHERE k IS NOT NULL
