-- Index suggestions with statistics, scored.
SELECT d.instance_id, d.database_id, d.index_handle,
       s.avg_total_user_cost * s.avg_user_impact * CAST(s.user_seeks + s.user_scans AS DOUBLE) AS improvement_measure,
       d.statement AS table_name, d.equality_columns, d.inequality_columns, d.included_columns
FROM missing_index_details d
JOIN missing_index_stats s ON s.instance_id = d.instance_id AND s.group_handle = d.index_group_handle
ORDER BY d.instance_id, improvement_measure DESC NULLS LAST
