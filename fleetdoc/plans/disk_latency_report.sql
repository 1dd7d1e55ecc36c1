-- Mean read and write stall per catalogued file at each capture.
WITH names AS (
  SELECT instance_id, database_id, arg_max(name, captured_at) AS database_name
  FROM server_databases GROUP BY ALL
)
SELECT s.instance_id, s.captured_at, n.database_name, s.database_id, s.file_id,
       s.num_of_reads, s.num_of_writes, s.io_stall_read_ms, s.io_stall_write_ms,
       CASE WHEN s.num_of_reads <> 0 THEN s.io_stall_read_ms // s.num_of_reads END AS avg_read_latency_ms,
       CASE WHEN s.num_of_writes <> 0 THEN s.io_stall_write_ms // s.num_of_writes END AS avg_write_latency_ms,
       f.physical_name
FROM file_io_stats s
JOIN master_files f USING (instance_id, database_id, file_id)
LEFT JOIN names n USING (instance_id, database_id)
ORDER BY s.instance_id, s.captured_at, avg_write_latency_ms DESC NULLS LAST
