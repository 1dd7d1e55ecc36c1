-- Files with risky growth settings, first finding that applies.
SELECT * FROM (
  SELECT instance_id, database_id, file_id, name, size, growth, is_percent_growth,
    CASE WHEN is_percent_growth AND size > 131072 THEN 'PERCENT_GROWTH'
         WHEN NOT is_percent_growth AND growth BETWEEN 1 AND 127 THEN 'TINY_GROWTH'
         WHEN growth = 0 THEN 'NO_GROWTH' END AS finding
  FROM master_files)
WHERE finding IS NOT NULL
