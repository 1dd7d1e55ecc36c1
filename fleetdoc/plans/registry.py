"""Every job of the package by name, for command-line runs and tests.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame;
``tables_dir`` holds one Parquet export per telemetry relation.
"""

from __future__ import annotations

from fleetdoc.plans import (activity, audits, databases, files, indexes, ingest, querystore,
                            summary, tables)

JOBS = {
    "disk_latency_report": files.disk_latency_report,
    "file_size_report": files.file_size_report,
    "query_plan_history": querystore.query_plan_history,
    "missing_index_ranking": indexes.missing_index_ranking,
    "table_index_columns": indexes.table_index_columns,
    "fragmented_indexes": indexes.fragmented_indexes,
    # Worklists and plans
    "index_maintenance_worklist": indexes.index_maintenance_worklist,
    "recovery_model_drift": databases.recovery_model_drift,
    "recovery_model_change_plan": databases.recovery_model_change_plan,
    "random_database_drill": databases.random_database_drill,
    "index_creation_plan": indexes.index_creation_plan,
    "synthetic_rows": databases.synthetic_rows,
    "file_io_deltas": files.file_io_deltas,
    "slow_file_intervals": files.slow_file_intervals,
    "fleet_latency_quantiles": files.fleet_latency_quantiles,
    "daily_activity": activity.daily_activity,
    "bottleneck_culprits": activity.bottleneck_culprits,
    # Feed audits
    "instance_restarts": audits.instance_restarts,
    "capture_completeness": audits.capture_completeness,
    "late_export_audit": audits.late_export_audit,
    "duplicate_export_audit": audits.duplicate_export_audit,
    # Files and databases
    "folder_latency": files.folder_latency,
    "recovery_change_effect": files.recovery_change_effect,
    "database_size_rollup": files.database_size_rollup,
    "file_growth_trend": files.file_growth_trend,
    "days_until_file_full": files.days_until_file_full,
    "log_file_audit": files.log_file_audit,
    "autogrowth_risk": files.autogrowth_risk,
    "orphan_file_io": files.orphan_file_io,
    "database_state_changes": databases.database_state_changes,
    # Indexes
    "duplicate_indexes": indexes.duplicate_indexes,
    "redundant_prefix_indexes": indexes.redundant_prefix_indexes,
    "missing_index_already_covered": indexes.missing_index_already_covered,
    "heap_tables": indexes.heap_tables,
    "disabled_indexes": indexes.disabled_indexes,
    "fragmentation_trend": indexes.fragmentation_trend,
    "maintenance_effect": indexes.maintenance_effect,
    "indexes_per_table": indexes.indexes_per_table,
    "fleet_missing_index_patterns": indexes.fleet_missing_index_patterns,
    # Query store
    "plan_regressions": querystore.plan_regressions,
    "plan_count_per_query": querystore.plan_count_per_query,
    "forced_plan_audit": querystore.forced_plan_audit,
    "orphan_plans": querystore.orphan_plans,
    "query_hash_groups": querystore.query_hash_groups,
    # Loading
    "telemetry_ingest": ingest.telemetry_ingest,
    "capture_upsert": ingest.capture_upsert,
    "table_load": tables.table_load,
    # Stored-table upkeep
    "table_statistics": tables.table_statistics,
    "statistics_refresh": tables.statistics_refresh,
    "layout_fragmentation": tables.layout_fragmentation,
    "table_reorganize": tables.table_reorganize,
    "table_rebuild": tables.table_rebuild,
    "table_compact": tables.table_compact,
    "table_snapshot": tables.table_snapshot,
    "database_archive": databases.database_archive,
    "table_maintain": tables.table_maintain,
    "fleet_health_summary": summary.fleet_health_summary,
}
