-- Name and row count of the inventory snapshot stamped with its latest capture.
SELECT 'server_databases_BeforeChange_' || strftime(max(captured_at), '%Y-%m-%d_%H-%M-%S') AS snapshot_name,
       count(*) AS row_count
FROM server_databases
