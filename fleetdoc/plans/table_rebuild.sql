-- A range-sorted copy holds exactly the rows of its source.
SELECT * FROM query_stats
