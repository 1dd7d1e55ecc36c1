-- Key and included columns of every index on the table with the most indexes.
WITH t AS (SELECT lower(table_name) AS t FROM index_catalog GROUP BY 1 ORDER BY count(*) DESC, t LIMIT 1),
i AS (SELECT c.* FROM index_catalog c JOIN t ON lower(c.table_name) = t.t WHERE c.type_desc <> 'HEAP')
SELECT instance_id, database_id, schema_name, index_name, index_type, is_primary_key, is_unique,
       column_name, key_ordinal, is_included_column FROM (
  SELECT instance_id, database_id, schema_name, index_name, type_desc AS index_type, is_primary_key, is_unique,
         key_columns[g] AS column_name, CAST(g AS INTEGER) AS key_ordinal, false AS is_included_column
  FROM (SELECT *, generate_subscripts(key_columns, 1) AS g FROM i)
  UNION ALL
  SELECT instance_id, database_id, schema_name, index_name, type_desc, is_primary_key, is_unique,
         unnest(included_columns), 0, true
  FROM i)
ORDER BY instance_id, database_id, index_name NULLS FIRST, key_ordinal
