-- I/O rows of uncatalogued files and catalog files of unknown databases.
SELECT 'UNKNOWN_FILE' AS kind, instance_id, database_id, file_id, count(DISTINCT captured_at) AS captures
FROM file_io_stats s
WHERE NOT EXISTS (SELECT 1 FROM master_files f WHERE f.instance_id = s.instance_id
                  AND f.database_id = s.database_id AND f.file_id = s.file_id)
GROUP BY ALL
UNION ALL
SELECT 'UNKNOWN_DATABASE', instance_id, database_id, file_id, CAST(NULL AS BIGINT)
FROM master_files f
WHERE NOT EXISTS (SELECT 1 FROM server_databases d WHERE d.instance_id = f.instance_id
                  AND d.database_id = f.database_id)
