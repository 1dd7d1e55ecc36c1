-- Rows read, loaded once, quarantined for a NULL key column, and repeats dropped.
SELECT relation, rows_read, rows_loaded, rows_quarantined,
       rows_read - rows_loaded - rows_quarantined AS duplicates_dropped
FROM (
SELECT 'server_databases' AS relation, (SELECT count(*) FROM server_databases) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM server_databases WHERE instance_id IS NOT NULL AND database_id IS NOT NULL AND captured_at IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM server_databases WHERE instance_id IS NULL OR database_id IS NULL OR captured_at IS NULL) AS rows_quarantined
UNION ALL
SELECT 'master_files' AS relation, (SELECT count(*) FROM master_files) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM master_files WHERE instance_id IS NOT NULL AND database_id IS NOT NULL AND file_id IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM master_files WHERE instance_id IS NULL OR database_id IS NULL OR file_id IS NULL) AS rows_quarantined
UNION ALL
SELECT 'file_io_stats' AS relation, (SELECT count(*) FROM file_io_stats) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM file_io_stats WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND database_id IS NOT NULL AND file_id IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM file_io_stats WHERE instance_id IS NULL OR captured_at IS NULL OR database_id IS NULL OR file_id IS NULL) AS rows_quarantined
UNION ALL
SELECT 'wait_stats' AS relation, (SELECT count(*) FROM wait_stats) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wait_stats WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND wait_type IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM wait_stats WHERE instance_id IS NULL OR captured_at IS NULL OR wait_type IS NULL) AS rows_quarantined
UNION ALL
SELECT 'query_stats' AS relation, (SELECT count(*) FROM query_stats) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM query_stats WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND plan_handle IS NOT NULL AND statement_start_offset IS NOT NULL AND statement_end_offset IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM query_stats WHERE instance_id IS NULL OR captured_at IS NULL OR plan_handle IS NULL OR statement_start_offset IS NULL OR statement_end_offset IS NULL) AS rows_quarantined
UNION ALL
SELECT 'sql_texts' AS relation, (SELECT count(*) FROM sql_texts) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sql_texts WHERE instance_id IS NOT NULL AND sql_handle IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM sql_texts WHERE instance_id IS NULL OR sql_handle IS NULL) AS rows_quarantined
UNION ALL
SELECT 'store_queries' AS relation, (SELECT count(*) FROM store_queries) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_queries WHERE instance_id IS NOT NULL AND database_id IS NOT NULL AND query_id IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM store_queries WHERE instance_id IS NULL OR database_id IS NULL OR query_id IS NULL) AS rows_quarantined
UNION ALL
SELECT 'store_plans' AS relation, (SELECT count(*) FROM store_plans) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM store_plans WHERE instance_id IS NOT NULL AND database_id IS NOT NULL AND plan_id IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM store_plans WHERE instance_id IS NULL OR database_id IS NULL OR plan_id IS NULL) AS rows_quarantined
UNION ALL
SELECT 'index_catalog' AS relation, (SELECT count(*) FROM index_catalog) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM index_catalog WHERE instance_id IS NOT NULL AND database_id IS NOT NULL AND object_id IS NOT NULL AND index_id IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM index_catalog WHERE instance_id IS NULL OR database_id IS NULL OR object_id IS NULL OR index_id IS NULL) AS rows_quarantined
UNION ALL
SELECT 'index_physical_stats' AS relation, (SELECT count(*) FROM index_physical_stats) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM index_physical_stats WHERE instance_id IS NOT NULL AND captured_at IS NOT NULL AND database_id IS NOT NULL AND object_id IS NOT NULL AND index_id IS NOT NULL AND partition_number IS NOT NULL AND alloc_unit_type_desc IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM index_physical_stats WHERE instance_id IS NULL OR captured_at IS NULL OR database_id IS NULL OR object_id IS NULL OR index_id IS NULL OR partition_number IS NULL OR alloc_unit_type_desc IS NULL) AS rows_quarantined
UNION ALL
SELECT 'missing_index_details' AS relation, (SELECT count(*) FROM missing_index_details) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM missing_index_details WHERE instance_id IS NOT NULL AND index_handle IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM missing_index_details WHERE instance_id IS NULL OR index_handle IS NULL) AS rows_quarantined
UNION ALL
SELECT 'missing_index_stats' AS relation, (SELECT count(*) FROM missing_index_stats) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM missing_index_stats WHERE instance_id IS NOT NULL AND group_handle IS NOT NULL)) AS rows_loaded,
       (SELECT count(*) FROM missing_index_stats WHERE instance_id IS NULL OR group_handle IS NULL) AS rows_quarantined
)
