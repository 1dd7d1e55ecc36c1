-- Files whose growth trend reaches their maximum size (8 KB pages) within 90 days,
-- counted from the size at their latest capture.
WITH xy AS (
  SELECT instance_id, database_id, file_id,
         (epoch_us(captured_at) - epoch_us(TIMESTAMP '2026-10-01 00:00:00')) / 86400000000.0 AS x,
         CAST(size_on_disk_bytes AS DOUBLE) AS y
  FROM (SELECT DISTINCT instance_id, database_id, file_id, captured_at, size_on_disk_bytes
        FROM file_io_stats)
), trend AS (
  SELECT instance_id, database_id, file_id, regr_slope(y, x) AS bytes_per_day
  FROM xy GROUP BY instance_id, database_id, file_id HAVING count(*) >= 3
), latest AS (
  SELECT instance_id, database_id, file_id,
         arg_max(size_on_disk_bytes, captured_at) AS latest_bytes
  FROM file_io_stats GROUP BY instance_id, database_id, file_id
), joined AS (
  SELECT t.instance_id, t.database_id, t.file_id, m.physical_name,
         CAST(m.max_size AS BIGINT) * 8192 AS max_bytes, l.latest_bytes, t.bytes_per_day
  FROM trend t
  JOIN master_files m USING (instance_id, database_id, file_id)
  JOIN latest l USING (instance_id, database_id, file_id)
  WHERE t.bytes_per_day > 0 AND m.max_size <> -1
)
SELECT *, (max_bytes - latest_bytes) / bytes_per_day AS days_left
FROM joined
WHERE (max_bytes - latest_bytes) / bytes_per_day <= 90
