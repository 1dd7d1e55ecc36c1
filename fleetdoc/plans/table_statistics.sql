-- Per column of the statement-counter table: rows, NULLs, distinct non-NULL values,
-- and the smallest and largest value as text (timestamps to the microsecond).
SELECT 'instance_id' AS column_name, count(*) AS row_count, count(*) - count(instance_id) AS null_count,
       count(DISTINCT instance_id) AS distinct_count, CAST(min(instance_id) AS VARCHAR) AS min_value, CAST(max(instance_id) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'captured_at' AS column_name, count(*) AS row_count, count(*) - count(captured_at) AS null_count,
       count(DISTINCT captured_at) AS distinct_count, strftime(min(captured_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(captured_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM query_stats
UNION ALL
SELECT 'sql_handle' AS column_name, count(*) AS row_count, count(*) - count(sql_handle) AS null_count,
       count(DISTINCT sql_handle) AS distinct_count, CAST(min(sql_handle) AS VARCHAR) AS min_value, CAST(max(sql_handle) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'plan_handle' AS column_name, count(*) AS row_count, count(*) - count(plan_handle) AS null_count,
       count(DISTINCT plan_handle) AS distinct_count, CAST(min(plan_handle) AS VARCHAR) AS min_value, CAST(max(plan_handle) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'statement_start_offset' AS column_name, count(*) AS row_count, count(*) - count(statement_start_offset) AS null_count,
       count(DISTINCT statement_start_offset) AS distinct_count, CAST(min(statement_start_offset) AS VARCHAR) AS min_value, CAST(max(statement_start_offset) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'statement_end_offset' AS column_name, count(*) AS row_count, count(*) - count(statement_end_offset) AS null_count,
       count(DISTINCT statement_end_offset) AS distinct_count, CAST(min(statement_end_offset) AS VARCHAR) AS min_value, CAST(max(statement_end_offset) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'creation_time' AS column_name, count(*) AS row_count, count(*) - count(creation_time) AS null_count,
       count(DISTINCT creation_time) AS distinct_count, strftime(min(creation_time), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(creation_time), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM query_stats
UNION ALL
SELECT 'last_execution_time' AS column_name, count(*) AS row_count, count(*) - count(last_execution_time) AS null_count,
       count(DISTINCT last_execution_time) AS distinct_count, strftime(min(last_execution_time), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(last_execution_time), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM query_stats
UNION ALL
SELECT 'execution_count' AS column_name, count(*) AS row_count, count(*) - count(execution_count) AS null_count,
       count(DISTINCT execution_count) AS distinct_count, CAST(min(execution_count) AS VARCHAR) AS min_value, CAST(max(execution_count) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'total_worker_time' AS column_name, count(*) AS row_count, count(*) - count(total_worker_time) AS null_count,
       count(DISTINCT total_worker_time) AS distinct_count, CAST(min(total_worker_time) AS VARCHAR) AS min_value, CAST(max(total_worker_time) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'total_elapsed_time' AS column_name, count(*) AS row_count, count(*) - count(total_elapsed_time) AS null_count,
       count(DISTINCT total_elapsed_time) AS distinct_count, CAST(min(total_elapsed_time) AS VARCHAR) AS min_value, CAST(max(total_elapsed_time) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'total_logical_reads' AS column_name, count(*) AS row_count, count(*) - count(total_logical_reads) AS null_count,
       count(DISTINCT total_logical_reads) AS distinct_count, CAST(min(total_logical_reads) AS VARCHAR) AS min_value, CAST(max(total_logical_reads) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'total_rows' AS column_name, count(*) AS row_count, count(*) - count(total_rows) AS null_count,
       count(DISTINCT total_rows) AS distinct_count, CAST(min(total_rows) AS VARCHAR) AS min_value, CAST(max(total_rows) AS VARCHAR) AS max_value
FROM query_stats
UNION ALL
SELECT 'exported_at' AS column_name, count(*) AS row_count, count(*) - count(exported_at) AS null_count,
       count(DISTINCT exported_at) AS distinct_count, strftime(min(exported_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value, strftime(max(exported_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value
FROM query_stats
