-- Reorganize commands for named, enabled b-tree indexes over 10 percent fragmented.
SELECT s.instance_id, s.captured_at, s.database_id, c.schema_name, c.table_name, c.index_name,
       s.avg_fragmentation_in_percent, 'REORGANIZE' AS action,
       'ALTER INDEX [' || replace(c.index_name, ']', ']]') || '] ON [' || replace(c.schema_name, ']', ']]')
         || '].[' || replace(c.table_name, ']', ']]') || '] REORGANIZE;' AS command
FROM index_physical_stats s JOIN index_catalog c USING (instance_id, database_id, object_id, index_id)
WHERE s.avg_fragmentation_in_percent > 10 AND c.index_name IS NOT NULL AND NOT c.is_disabled
  AND c.type_desc IN ('CLUSTERED', 'NONCLUSTERED')
