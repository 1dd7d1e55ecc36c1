"""Declared schemas of the telemetry relations.

Each relation is an export of one catalog view or counter view, stacked over
many instances (servers) and, for counter views, many captures. Ids such as
``database_id`` repeat across instances, so ``instance_id`` leads every key.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_BOOL = T.BooleanType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "server_databases": _schema(
        ("instance_id", _LONG), ("database_id", _INT), ("name", _STR),
        ("state_desc", _STR), ("recovery_model_desc", _STR),
        ("compatibility_level", T.ShortType()), ("create_date", _TS),
        ("captured_at", _TS)),
    "master_files": _schema(
        ("instance_id", _LONG), ("database_id", _INT), ("file_id", _INT),
        ("type_desc", _STR), ("name", _STR), ("physical_name", _STR),
        ("size", _INT), ("max_size", _INT), ("growth", _INT),
        ("is_percent_growth", _BOOL)),
    "file_io_stats": _schema(
        ("instance_id", _LONG), ("captured_at", _TS), ("sqlserver_start_time", _TS),
        ("database_id", _INT), ("file_id", _INT), ("sample_ms", _LONG),
        ("num_of_reads", _LONG), ("num_of_bytes_read", _LONG),
        ("io_stall_read_ms", _LONG), ("num_of_writes", _LONG),
        ("num_of_bytes_written", _LONG), ("io_stall_write_ms", _LONG),
        ("size_on_disk_bytes", _LONG), ("exported_at", _TS)),
    "wait_stats": _schema(
        ("instance_id", _LONG), ("captured_at", _TS), ("sqlserver_start_time", _TS),
        ("wait_type", _STR), ("waiting_tasks_count", _LONG), ("wait_time_ms", _LONG),
        ("max_wait_time_ms", _LONG), ("signal_wait_time_ms", _LONG),
        ("exported_at", _TS)),
    "query_stats": _schema(
        ("instance_id", _LONG), ("captured_at", _TS), ("sql_handle", _STR),
        ("plan_handle", _STR), ("statement_start_offset", _INT),
        ("statement_end_offset", _INT), ("creation_time", _TS),
        ("last_execution_time", _TS), ("execution_count", _LONG),
        ("total_worker_time", _LONG), ("total_elapsed_time", _LONG),
        ("total_logical_reads", _LONG), ("total_rows", _LONG), ("exported_at", _TS)),
    "sql_texts": _schema(
        ("instance_id", _LONG), ("sql_handle", _STR), ("dbid", T.ShortType()),
        ("encrypted", _BOOL), ("text", _STR)),
    "store_queries": _schema(
        ("instance_id", _LONG), ("database_id", _INT), ("query_id", _LONG),
        ("query_text_id", _LONG), ("query_sql_text", _STR), ("query_hash", _STR),
        ("last_execution_time", _TS)),
    "store_plans": _schema(
        ("instance_id", _LONG), ("database_id", _INT), ("plan_id", _LONG),
        ("query_id", _LONG), ("query_plan", _STR), ("is_forced_plan", _BOOL),
        ("count_executions", _LONG), ("avg_duration", _DBL), ("avg_cpu_time", _DBL),
        ("first_execution_time", _TS), ("last_execution_time", _TS)),
    "index_catalog": _schema(
        ("instance_id", _LONG), ("database_id", _INT), ("schema_name", _STR),
        ("table_name", _STR), ("object_id", _INT), ("index_id", _INT),
        ("index_name", _STR), ("type_desc", _STR), ("is_primary_key", _BOOL),
        ("is_unique", _BOOL), ("is_disabled", _BOOL),
        ("key_columns", T.ArrayType(_STR)), ("included_columns", T.ArrayType(_STR))),
    "index_physical_stats": _schema(
        ("instance_id", _LONG), ("captured_at", _TS), ("database_id", _INT),
        ("object_id", _INT), ("index_id", _INT), ("partition_number", _INT),
        ("alloc_unit_type_desc", _STR), ("avg_fragmentation_in_percent", _DBL),
        ("fragment_count", _LONG), ("page_count", _LONG)),
    "missing_index_details": _schema(
        ("instance_id", _LONG), ("database_id", _INT), ("index_handle", _INT),
        ("index_group_handle", _INT), ("statement", _STR),
        ("equality_columns", _STR), ("inequality_columns", _STR),
        ("included_columns", _STR)),
    "missing_index_stats": _schema(
        ("instance_id", _LONG), ("group_handle", _INT), ("unique_compiles", _LONG),
        ("user_seeks", _LONG), ("user_scans", _LONG), ("last_user_seek", _TS),
        ("avg_total_user_cost", _DBL), ("avg_user_impact", _DBL)),
}

# The identifying key of each relation: a row missing any of these columns
# cannot be placed and is quarantined on ingest. Counter relations carry the
# capture time in the key; a capture key is held once in a stored table.
KEYS: dict[str, tuple[str, ...]] = {
    "server_databases": ("instance_id", "database_id", "captured_at"),
    "master_files": ("instance_id", "database_id", "file_id"),
    "file_io_stats": ("instance_id", "captured_at", "database_id", "file_id"),
    "wait_stats": ("instance_id", "captured_at", "wait_type"),
    "query_stats": ("instance_id", "captured_at", "plan_handle",
                    "statement_start_offset", "statement_end_offset"),
    "sql_texts": ("instance_id", "sql_handle"),
    "store_queries": ("instance_id", "database_id", "query_id"),
    "store_plans": ("instance_id", "database_id", "plan_id"),
    "index_catalog": ("instance_id", "database_id", "object_id", "index_id"),
    "index_physical_stats": ("instance_id", "captured_at", "database_id", "object_id",
                             "index_id", "partition_number", "alloc_unit_type_desc"),
    "missing_index_details": ("instance_id", "index_handle"),
    "missing_index_stats": ("instance_id", "group_handle"),
}

RELATIONS: tuple[str, ...] = tuple(SCHEMAS)
