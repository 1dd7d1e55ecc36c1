-- Every wait counter row, longest wait first within each capture.
SELECT * FROM wait_stats ORDER BY instance_id, captured_at, wait_time_ms DESC NULLS LAST
