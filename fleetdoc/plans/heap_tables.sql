-- Tables with a heap, their other indexes and latest heap pages.
WITH t AS (
  SELECT instance_id, database_id, object_id, max(schema_name) AS schema_name, max(table_name) AS table_name,
         count(*) FILTER (WHERE index_id = 0) AS heaps, count(*) FILTER (WHERE index_id <> 0) AS nonclustered
  FROM index_catalog GROUP BY ALL
),
latest AS (SELECT instance_id, database_id, object_id, max(captured_at) AS latest FROM index_physical_stats GROUP BY ALL),
pages AS (
  SELECT s.instance_id, s.database_id, s.object_id, CAST(sum(s.page_count) AS BIGINT) AS page_count
  FROM index_physical_stats s JOIN latest l USING (instance_id, database_id, object_id)
  WHERE s.index_id = 0 AND s.captured_at = l.latest GROUP BY ALL
)
SELECT t.instance_id, t.database_id, t.object_id, t.schema_name, t.table_name, t.nonclustered, p.page_count
FROM t LEFT JOIN pages p USING (instance_id, database_id, object_id) WHERE t.heaps > 0
