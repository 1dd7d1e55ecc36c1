-- A created table read back holds exactly the input rows.
SELECT * FROM wait_stats
