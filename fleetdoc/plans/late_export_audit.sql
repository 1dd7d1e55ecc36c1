-- Rows exported over a day after capture, per counter table and instance.
WITH d AS (
  SELECT 'wait_stats' AS table_name, instance_id, epoch_us(exported_at) - epoch_us(captured_at) AS delay FROM wait_stats
  UNION ALL SELECT 'file_io_stats', instance_id, epoch_us(exported_at) - epoch_us(captured_at) FROM file_io_stats
  UNION ALL SELECT 'query_stats', instance_id, epoch_us(exported_at) - epoch_us(captured_at) FROM query_stats
)
SELECT table_name, instance_id, count(*) AS total_rows,
       count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL
