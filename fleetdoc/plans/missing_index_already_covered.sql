-- Index suggestions an enabled index of the same table already serves: its keys start with
-- the wanted equality columns in any order, then the inequality columns. Lowest such index.
WITH sug AS (
  SELECT instance_id, database_id, index_handle, statement,
         regexp_extract_all(statement, '\[((?:[^\]]|\]\])*)\]', 1) AS parts,
         list_sort(list_transform(list_filter(list_transform(
             string_split(coalesce(equality_columns, ''), ','),
             lambda s: regexp_replace(trim(s), '^\[|\]$', '', 'g')), lambda s: s <> ''), lambda x: lower(x))) AS eq,
         list_transform(list_filter(list_transform(
             string_split(coalesce(inequality_columns, ''), ','),
             lambda s: regexp_replace(trim(s), '^\[|\]$', '', 'g')), lambda s: s <> ''), lambda x: lower(x)) AS ineq
  FROM missing_index_details
), named AS (
  SELECT *,
         lower(CASE WHEN len(parts) >= 2 THEN replace(parts[len(parts) - 1], ']]', ']') END) AS schema_l,
         lower(CASE WHEN len(parts) >= 1 THEN replace(parts[len(parts)], ']]', ']') END) AS table_l
  FROM sug
), idx AS (
  SELECT instance_id, database_id, index_id, index_name, lower(schema_name) AS schema_l,
         lower(table_name) AS table_l, list_transform(key_columns, lambda x: lower(x)) AS keys
  FROM index_catalog
  WHERE index_id <> 0 AND NOT is_disabled
)
SELECT s.instance_id, s.database_id, s.index_handle, s.statement,
       min(i.index_id) AS index_id, arg_min(i.index_name, i.index_id) AS index_name
FROM named s
JOIN idx i
  ON s.instance_id = i.instance_id AND s.database_id = i.database_id
 AND s.schema_l = i.schema_l AND s.table_l = i.table_l
 AND len(i.keys) >= len(s.eq) + len(s.ineq)
 AND list_sort(list_slice(i.keys, 1, len(s.eq))) = s.eq
 AND list_slice(i.keys, len(s.eq) + 1, len(s.eq) + len(s.ineq)) = s.ineq
GROUP BY s.instance_id, s.database_id, s.index_handle, s.statement
