-- Indexes of one table with the same key columns, compared case-insensitively.
SELECT instance_id, database_id, object_id, k AS key_columns, count(*) AS indexes,
       list_sort(list(index_name) FILTER (WHERE index_name IS NOT NULL)) AS index_names,
       count(DISTINCT list_sort(list_distinct(list_transform(included_columns, lambda x: lower(x))))) = 1
         AS same_includes
FROM (SELECT *, list_transform(key_columns, lambda x: lower(x)) AS k FROM index_catalog WHERE index_id <> 0)
GROUP BY instance_id, database_id, object_id, k HAVING count(*) >= 2
