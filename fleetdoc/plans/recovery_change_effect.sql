-- Builds on: file_io_deltas
-- Log size and write latency of a database in the times around each change of its recovery model.
WITH c AS (
  SELECT DISTINCT instance_id, database_id, captured_at, recovery_model_desc AS model FROM server_databases
  WHERE recovery_model_desc IS NOT NULL
), p AS (
  SELECT *, lag(model) OVER w AS old_model, lag(captured_at) OVER w AS previous FROM c
  WINDOW w AS (PARTITION BY instance_id, database_id ORDER BY captured_at)
), x AS (
  SELECT *, lag(captured_at) OVER w AS since, lead(previous) OVER w AS until FROM p WHERE model <> old_model
  WINDOW w AS (PARTITION BY instance_id, database_id ORDER BY captured_at)
), logs AS (SELECT DISTINCT instance_id, database_id, file_id FROM master_files WHERE type_desc = 'LOG'),
sizes AS (
  SELECT x.instance_id, x.database_id, x.captured_at,
         arg_max(size_on_disk_bytes, f.captured_at) FILTER (f.captured_at <= previous AND (since IS NULL OR f.captured_at >= since)) AS b,
         arg_max(size_on_disk_bytes, f.captured_at) FILTER (f.captured_at >= x.captured_at AND (until IS NULL OR f.captured_at <= until)) AS a
  FROM x JOIN logs USING (instance_id, database_id) JOIN file_io_stats f USING (instance_id, database_id, file_id)
  GROUP BY x.instance_id, x.database_id, x.captured_at, file_id
), size AS (
  SELECT instance_id, database_id, captured_at, sum(b)::BIGINT AS log_bytes_before, sum(a)::BIGINT AS log_bytes_after FROM sizes GROUP BY ALL
), d AS (
  SELECT x.instance_id, x.database_id, x.captured_at, write_stall_ms AS ms, writes,
         interval_end <= previous AND (since IS NULL OR interval_start >= since) AS b,
         interval_start >= x.captured_at AND (until IS NULL OR interval_end <= until) AS a
  FROM x JOIN logs USING (instance_id, database_id) JOIN file_io_deltas USING (instance_id, database_id, file_id)
), speed AS (
  SELECT instance_id, database_id, captured_at, sum(ms) FILTER (b) / nullif(sum(writes) FILTER (b), 0) AS write_ms_before,
         sum(ms) FILTER (a) / nullif(sum(writes) FILTER (a), 0) AS write_ms_after FROM d GROUP BY ALL
)
SELECT instance_id, database_id, captured_at, previous AS previous_captured_at, old_model, model AS new_model,
       log_bytes_before, log_bytes_after, write_ms_before, write_ms_after
FROM x LEFT JOIN size USING (instance_id, database_id, captured_at) LEFT JOIN speed USING (instance_id, database_id, captured_at)
