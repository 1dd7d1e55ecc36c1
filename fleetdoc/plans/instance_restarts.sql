-- Each server start time of an instance after its first.
WITH s AS (
  SELECT instance_id, sqlserver_start_time AS start_time, min(captured_at) AS first_seen_capture
  FROM (SELECT instance_id, sqlserver_start_time, captured_at FROM wait_stats
        UNION ALL SELECT instance_id, sqlserver_start_time, captured_at FROM file_io_stats)
  GROUP BY ALL
)
SELECT instance_id, start_time, previous_start_time, first_seen_capture FROM (
  SELECT *, lag(start_time) OVER (PARTITION BY instance_id ORDER BY start_time) AS previous_start_time FROM s)
WHERE previous_start_time IS NOT NULL
