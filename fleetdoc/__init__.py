"""fleetdoc: database-fleet health reports and table upkeep as Spark jobs.

The package turns exports of catalog views and cumulative performance
counters from many database servers into reports (waits, file latency and
size, costly statements, recorded plans, missing and fragmented indexes),
maintenance worklists, trend and anomaly jobs, streaming monitors, and
Parquet table upkeep jobs (snapshot, profile, re-sort, compact).

Layout:

- ``sources``   typed scans of the telemetry relations and table writers
- ``functions`` column-expression helpers (UTF-16 cuts, fingerprints, hashes)
- ``operators`` DataFrame-in, DataFrame-out building blocks
- ``plans``     ready-to-run jobs taking ``(spark, tables_dir)``
- ``streaming`` Structured Streaming monitors over arriving exports
"""

__version__ = "0.1.0"
