-- Builds on: missing_index_ranking, missing_index_already_covered
-- One CREATE INDEX command for all equal suggestions that no index serves yet.
WITH lists AS (
  SELECT instance_id, database_id, table_name, index_handle, improvement_measure,
         [list_sort(list_distinct(list_transform(regexp_extract_all(coalesce(c, ''), '(?:\[(?:[^\]]|\]\])*\]|[^,\[])+'), lambda x: trim(x))))
          FOR c IN [equality_columns, inequality_columns, included_columns]] AS l
  FROM missing_index_ranking
  ANTI JOIN missing_index_already_covered USING (instance_id, database_id, index_handle)
), keyed AS (
  SELECT *, l[1] || list_filter(l[2], lambda x: NOT list_contains(l[1], x)) AS key_columns FROM lists
), summed AS (
  SELECT instance_id, database_id, table_name, key_columns, flatten(list(l[3])) AS included,
         count(*) AS suggestions, sum(improvement_measure) AS improvement_measure, min(index_handle) AS h
  FROM keyed WHERE len(key_columns) > 0 GROUP BY ALL
), merged AS (
  SELECT instance_id, database_id, table_name, key_columns,
         list_sort(list_filter(list_distinct(included), lambda x: NOT list_contains(key_columns, x))) AS included_columns,
         suggestions, improvement_measure, h
  FROM summed
)
SELECT * EXCLUDE (h), 'CREATE INDEX [IX_missing_' || h || '] ON ' || table_name || ' (' || array_to_string(key_columns, ', ') || ')'
       || CASE WHEN len(included_columns) > 0 THEN ' INCLUDE (' || array_to_string(included_columns, ', ') || ')' ELSE '' END || ';' AS command
FROM merged
