-- Disabled indexes with their table and keys.
SELECT instance_id, database_id, schema_name, table_name, index_name, type_desc, key_columns
FROM index_catalog WHERE is_disabled
