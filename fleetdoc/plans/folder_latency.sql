-- Builds on: file_io_deltas
-- Latency by the folder that holds the files.
WITH s AS (
  SELECT d.instance_id, regexp_extract(f.physical_name, '^(?s:.*)[/\\]') AS folder,
         count(DISTINCT (d.database_id, d.file_id)) AS files, CAST(sum(reads) AS BIGINT) AS reads,
         CAST(sum(writes) AS BIGINT) AS writes, CAST(sum(read_stall_ms) AS BIGINT) AS read_stall_ms,
         CAST(sum(write_stall_ms) AS BIGINT) AS write_stall_ms
  FROM file_io_deltas d JOIN master_files f USING (instance_id, database_id, file_id)
  GROUP BY ALL
), l AS (
  SELECT *, CASE WHEN reads <> 0 THEN read_stall_ms // reads END AS read_latency_ms,
         CASE WHEN writes <> 0 THEN write_stall_ms // writes END AS write_latency_ms
  FROM s
)
SELECT *, CAST(row_number() OVER (PARTITION BY instance_id ORDER BY write_latency_ms DESC NULLS LAST, folder) AS INTEGER) AS write_rank
FROM l
