-- File I/O counter deltas per interval with interval latencies.
WITH fdistinct AS (SELECT DISTINCT * FROM file_io_stats),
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
)
SELECT * FROM fd
