-- Tables with more than 8 non-heap indexes.
SELECT instance_id, database_id, object_id, max(schema_name) AS schema_name, max(table_name) AS table_name,
       count(*) AS indexes, CAST(sum(len(key_columns)) AS BIGINT) AS key_column_total
FROM index_catalog WHERE index_id <> 0 GROUP BY ALL HAVING count(*) > 8
