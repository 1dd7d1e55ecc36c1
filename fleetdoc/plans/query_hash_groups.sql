-- Query hashes shared by several queries of one database.
SELECT instance_id, database_id, query_hash, count(*) AS queries, count(DISTINCT query_sql_text) AS distinct_texts,
       list_sort(list(query_id)) AS query_ids
FROM store_queries GROUP BY ALL HAVING count(*) >= 2
