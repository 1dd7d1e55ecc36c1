-- Least-squares growth of on-disk size per file over its distinct captures,
-- x in days since 2026-10-01; r2 NULL when the size never changes.
WITH xy AS (
  SELECT instance_id, database_id, file_id,
         (epoch_us(captured_at) - epoch_us(TIMESTAMP '2026-10-01 00:00:00')) / 86400000000.0 AS x,
         CAST(size_on_disk_bytes AS DOUBLE) AS y
  FROM (SELECT DISTINCT instance_id, database_id, file_id, captured_at, size_on_disk_bytes
        FROM file_io_stats)
)
SELECT instance_id, database_id, file_id, count(*) AS captures,
       regr_slope(y, x) AS bytes_per_day, regr_intercept(y, x) AS intercept_bytes,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM xy
GROUP BY instance_id, database_id, file_id
HAVING count(*) >= 3
