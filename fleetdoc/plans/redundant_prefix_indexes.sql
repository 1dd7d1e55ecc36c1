-- Enabled non-unique indexes whose keys are a strict leading prefix of another index's keys.
WITH e AS (SELECT *, list_transform(key_columns, lambda x: lower(x)) AS k FROM index_catalog
           WHERE index_id <> 0 AND NOT is_disabled)
SELECT a.instance_id, a.database_id, a.object_id, a.index_id, a.index_name,
       b.index_id AS wider_index_id, b.index_name AS wider_index_name
FROM e a JOIN e b USING (instance_id, database_id, object_id)
WHERE NOT a.is_primary_key AND NOT a.is_unique AND len(a.k) > 0 AND len(a.k) < len(b.k)
  AND b.k[1:len(a.k)] = a.k AND a.index_id <> b.index_id
