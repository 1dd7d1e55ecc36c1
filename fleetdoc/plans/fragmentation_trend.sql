-- Page-weighted fragmentation per index capture against the previous capture.
WITH f AS (
  SELECT instance_id, database_id, object_id, index_id, captured_at, CAST(sum(page_count) AS BIGINT) AS pages,
         CASE WHEN sum(page_count) <> 0
              THEN sum(avg_fragmentation_in_percent * page_count) / sum(page_count) END AS fragmentation
  FROM index_physical_stats GROUP BY ALL
),
l AS (SELECT *, lag(fragmentation) OVER s AS previous_fragmentation, row_number() OVER s AS seq
      FROM f WINDOW s AS (PARTITION BY instance_id, database_id, object_id, index_id ORDER BY captured_at))
SELECT instance_id, database_id, object_id, index_id, captured_at, pages, fragmentation, previous_fragmentation,
       fragmentation - previous_fragmentation AS change
FROM l WHERE seq > 1
