-- Statistics rows over 10 percent fragmented, with names.
SELECT s.instance_id, s.captured_at, s.database_id, c.schema_name, c.table_name, c.index_name,
       s.avg_fragmentation_in_percent
FROM index_physical_stats s JOIN index_catalog c USING (instance_id, database_id, object_id, index_id)
WHERE s.avg_fragmentation_in_percent > 10
