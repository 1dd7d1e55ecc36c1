-- Sets of exactly equal rows occurring more than once, per table, with their copy count.
SELECT 'server_databases' AS table_name, any_value(instance_id) AS instance_id, count(*) AS copies
FROM server_databases t GROUP BY t HAVING count(*) > 1
UNION ALL
SELECT 'file_io_stats', any_value(instance_id), count(*)
FROM file_io_stats t GROUP BY t HAVING count(*) > 1
UNION ALL
SELECT 'wait_stats', any_value(instance_id), count(*)
FROM wait_stats t GROUP BY t HAVING count(*) > 1
UNION ALL
SELECT 'query_stats', any_value(instance_id), count(*)
FROM query_stats t GROUP BY t HAVING count(*) > 1
UNION ALL
SELECT 'sql_texts', any_value(instance_id), count(*)
FROM sql_texts t GROUP BY t HAVING count(*) > 1
