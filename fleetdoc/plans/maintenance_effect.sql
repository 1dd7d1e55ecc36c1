-- Index captures on the maintenance worklist and whether the next capture was repaired.
WITH f AS (
  SELECT instance_id, database_id, object_id, index_id, captured_at,
         CASE WHEN sum(page_count) <> 0
              THEN sum(avg_fragmentation_in_percent * page_count) / sum(page_count) END AS fragmentation
  FROM index_physical_stats GROUP BY ALL
),
n AS (SELECT *, lead(captured_at) OVER s AS next_captured_at, lead(fragmentation) OVER s AS next_fragmentation
      FROM f WINDOW s AS (PARTITION BY instance_id, database_id, object_id, index_id ORDER BY captured_at)),
listed AS (
  SELECT DISTINCT s.instance_id, s.database_id, s.object_id, s.index_id, s.captured_at
  FROM index_physical_stats s JOIN index_catalog c USING (instance_id, database_id, object_id, index_id)
  WHERE s.avg_fragmentation_in_percent > 10 AND c.index_name IS NOT NULL AND NOT c.is_disabled
    AND c.type_desc IN ('CLUSTERED', 'NONCLUSTERED')
)
SELECT n.instance_id, n.database_id, n.object_id, n.index_id, n.captured_at, n.fragmentation,
       n.next_captured_at, n.next_fragmentation,
       CASE WHEN n.next_captured_at IS NOT NULL THEN n.next_fragmentation <= 10 END AS repaired
FROM n JOIN listed USING (instance_id, database_id, object_id, index_id, captured_at)
