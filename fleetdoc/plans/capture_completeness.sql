-- Distinct rows of each counter table per instance capture.
WITH w AS (SELECT instance_id, captured_at, count(*) AS n FROM (SELECT DISTINCT * FROM wait_stats) GROUP BY ALL),
f AS (SELECT instance_id, captured_at, count(*) AS n FROM (SELECT DISTINCT * FROM file_io_stats) GROUP BY ALL),
q AS (SELECT instance_id, captured_at, count(*) AS n FROM (SELECT DISTINCT * FROM query_stats) GROUP BY ALL),
i AS (SELECT instance_id, captured_at, count(*) AS n FROM (SELECT DISTINCT * FROM index_physical_stats) GROUP BY ALL),
k AS (SELECT instance_id, captured_at FROM w UNION SELECT instance_id, captured_at FROM f
      UNION SELECT instance_id, captured_at FROM q UNION SELECT instance_id, captured_at FROM i)
SELECT k.instance_id, k.captured_at, CAST(coalesce(w.n, 0) AS BIGINT) AS wait_rows,
       CAST(coalesce(f.n, 0) AS BIGINT) AS file_rows, CAST(coalesce(q.n, 0) AS BIGINT) AS query_rows,
       CAST(coalesce(i.n, 0) AS BIGINT) AS fragmentation_rows,
       coalesce(w.n, 0) > 0 AND coalesce(f.n, 0) > 0 AND coalesce(q.n, 0) > 0 AS complete
FROM k LEFT JOIN w USING (instance_id, captured_at) LEFT JOIN f USING (instance_id, captured_at)
LEFT JOIN q USING (instance_id, captured_at) LEFT JOIN i USING (instance_id, captured_at)
