-- Distinct capture keys held after merging every export, and the latest capture.
SELECT 'file_io_stats' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT instance_id, captured_at, database_id, file_id FROM file_io_stats
        WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND database_id IS NOT NULL
          AND file_id IS NOT NULL)) AS stored_rows,
       (SELECT max(captured_at) FROM file_io_stats) AS max_captured_at
UNION ALL
SELECT 'wait_stats',
       (SELECT count(*) FROM (SELECT DISTINCT instance_id, captured_at, wait_type FROM wait_stats
        WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND wait_type IS NOT NULL)),
       (SELECT max(captured_at) FROM wait_stats WHERE wait_type IS NOT NULL)
UNION ALL
SELECT 'query_stats',
       (SELECT count(*) FROM (SELECT DISTINCT instance_id, captured_at, plan_handle, statement_start_offset,
                                     statement_end_offset FROM query_stats
        WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND plan_handle IS NOT NULL
          AND statement_start_offset IS NOT NULL AND statement_end_offset IS NOT NULL)),
       (SELECT max(captured_at) FROM query_stats)
