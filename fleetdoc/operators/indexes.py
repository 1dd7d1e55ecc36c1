"""Index reports and maintenance worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdoc.functions.names import bracket, name_part, quoted_columns, split_column_list

INDEX_KEY = ("instance_id", "database_id", "object_id", "index_id")
TABLE_KEY = ("instance_id", "database_id", "object_id")
REBUILD_OPTIONS = "MAXDOP = 4, ONLINE = ON"
MAINTAINED_TYPES = ("CLUSTERED", "NONCLUSTERED")


def _lower_list(col):
    return F.transform(col, lambda x: F.lower(x))


def improvement_measure():
    """cost x impact x (seeks + scans), multiplied left to right, as a double."""
    return (F.col("avg_total_user_cost") * F.col("avg_user_impact")
            * (F.col("user_seeks") + F.col("user_scans")).cast("double"))


def missing_index_ranking(details: DataFrame, stats: DataFrame) -> DataFrame:
    """Score every index suggestion that has usage statistics, best first."""
    s = stats.withColumnRenamed("group_handle", "index_group_handle")
    return (details.join(s, ["instance_id", "index_group_handle"])
            .select("instance_id", "database_id", "index_handle",
                    improvement_measure().alias("improvement_measure"),
                    F.col("statement").alias("table_name"), "equality_columns",
                    "inequality_columns", "included_columns")
            .orderBy("instance_id", F.desc_nulls_last("improvement_measure")))


def table_index_columns(index_catalog: DataFrame, table: str,
                        schema: str | None = None) -> DataFrame:
    """Key and included columns of every index on one table, fleet-wide.

    Names match case-insensitively (white space kept); without ``schema``
    any schema matches. Key columns carry ordinals 1..n, included columns 0.
    """
    cond = F.lower("table_name") == F.lower(F.lit(table))
    if schema is not None:
        cond = cond & (F.lower("schema_name") == F.lower(F.lit(schema)))
    idx = index_catalog.filter(cond & (F.col("type_desc") != "HEAP"))
    keys = F.transform("key_columns", lambda c, i: F.struct(
        c.alias("column_name"), (i + 1).alias("key_ordinal"),
        F.lit(False).alias("is_included_column")))
    incl = F.transform("included_columns", lambda c: F.struct(
        c.alias("column_name"), F.lit(0).alias("key_ordinal"),
        F.lit(True).alias("is_included_column")))
    return (idx.select("instance_id", "database_id", "schema_name", "index_name",
                       F.col("type_desc").alias("index_type"), "is_primary_key", "is_unique",
                       F.inline(F.concat(keys, incl)))
            .withColumn("key_ordinal", F.col("key_ordinal").cast("int"))
            .orderBy("instance_id", "database_id", "index_name", "key_ordinal"))


def _fragmented_rows(index_physical_stats: DataFrame, index_catalog: DataFrame,
                     min_pct: float) -> DataFrame:
    cat = index_catalog.select(*INDEX_KEY, "schema_name", "table_name", "index_name",
                               "type_desc", "is_disabled")
    return (index_physical_stats.filter(F.col("avg_fragmentation_in_percent") > min_pct)
            .select(*INDEX_KEY, "captured_at", "avg_fragmentation_in_percent")
            .join(cat, list(INDEX_KEY)))


def fragmented_indexes(index_physical_stats: DataFrame, index_catalog: DataFrame,
                       min_pct: float = 10) -> DataFrame:
    """Statistics rows more than ``min_pct`` fragmented, with names; every
    partition and allocation unit row stays."""
    return _fragmented_rows(index_physical_stats, index_catalog, min_pct).select(
        "instance_id", "captured_at", "database_id", "schema_name", "table_name",
        "index_name", "avg_fragmentation_in_percent")


def _maintenance_rows(index_physical_stats, index_catalog, min_pct):
    return _fragmented_rows(index_physical_stats, index_catalog, min_pct).filter(
        F.col("index_name").isNotNull() & ~F.col("is_disabled")
        & F.col("type_desc").isin(*MAINTAINED_TYPES))


def maintenance_command(action):
    target = F.concat(bracket(F.col("index_name")), F.lit(" ON "),
                      bracket(F.col("schema_name")), F.lit("."), bracket(F.col("table_name")))
    tail = F.when(action == "REBUILD", F.lit(f" REBUILD WITH ({REBUILD_OPTIONS});")) \
        .otherwise(F.lit(" REORGANIZE;"))
    return F.concat(F.lit("ALTER INDEX "), target, tail)


def index_maintenance_worklist(index_physical_stats: DataFrame, index_catalog: DataFrame,
                               min_pct: float = 10,
                               rebuild_pct: float | None = None) -> DataFrame:
    """The REORGANIZE (or, above ``rebuild_pct``, REBUILD) command for each
    named, enabled clustered or nonclustered index row above ``min_pct``."""
    rows = _maintenance_rows(index_physical_stats, index_catalog, min_pct)
    action = F.lit("REORGANIZE") if rebuild_pct is None else F.when(
        F.col("avg_fragmentation_in_percent") > rebuild_pct, "REBUILD").otherwise("REORGANIZE")
    return (rows.withColumn("action", action)
            .select("instance_id", "captured_at", "database_id", "schema_name", "table_name",
                    "index_name", "avg_fragmentation_in_percent", "action",
                    maintenance_command(F.col("action")).alias("command")))


def index_fragmentation(index_physical_stats: DataFrame) -> DataFrame:
    """Page-weighted fragmentation per index and capture."""
    return (index_physical_stats.groupBy(*INDEX_KEY, "captured_at")
            .agg(F.sum("page_count").alias("pages"),
                 F.sum(F.col("avg_fragmentation_in_percent") * F.col("page_count"))
                 .alias("weighted"))
            .select(*INDEX_KEY, "captured_at", "pages",
                    F.when(F.col("pages") != 0, F.col("weighted") / F.col("pages"))
                    .alias("fragmentation")))


def fragmentation_trend(index_physical_stats: DataFrame) -> DataFrame:
    """How each index's weighted fragmentation moved between captures."""
    w = Window.partitionBy(*INDEX_KEY).orderBy("captured_at")
    f = index_fragmentation(index_physical_stats)
    return (f.withColumn("previous_fragmentation", F.lag("fragmentation").over(w))
            .withColumn("seq", F.row_number().over(w)).filter(F.col("seq") > 1)
            .select(*INDEX_KEY, "captured_at", "pages", "fragmentation",
                    "previous_fragmentation",
                    (F.col("fragmentation") - F.col("previous_fragmentation")).alias("change")))


def maintenance_effect(index_physical_stats: DataFrame, index_catalog: DataFrame,
                       min_pct: float = 10, repaired_pct: float = 10) -> DataFrame:
    """Index captures on the worklist and whether the next capture of the
    index was at most ``repaired_pct`` fragmented."""
    listed = (_maintenance_rows(index_physical_stats, index_catalog, min_pct)
              .select(*INDEX_KEY, "captured_at").distinct())
    w = Window.partitionBy(*INDEX_KEY).orderBy("captured_at")
    f = (index_fragmentation(index_physical_stats)
         .withColumn("next_captured_at", F.lead("captured_at").over(w))
         .withColumn("next_fragmentation", F.lead("fragmentation").over(w)))
    return (f.join(listed, [*INDEX_KEY, "captured_at"], "left_semi")
            .select(*INDEX_KEY, "captured_at", "fragmentation", "next_captured_at",
                    "next_fragmentation",
                    F.when(F.col("next_captured_at").isNotNull(),
                           F.col("next_fragmentation") <= repaired_pct).alias("repaired")))


def _non_heap(index_catalog: DataFrame) -> DataFrame:
    return index_catalog.filter(F.col("index_id") != 0)


def duplicate_indexes(index_catalog: DataFrame) -> DataFrame:
    """Indexes of one table with the same key columns in the same order
    (names compared case-insensitively)."""
    norm_incl = F.array_sort(F.array_distinct(_lower_list(F.col("included_columns"))))
    return (_non_heap(index_catalog)
            .withColumn("key_columns", _lower_list(F.col("key_columns")))
            .groupBy(*TABLE_KEY, "key_columns")
            .agg(F.count("*").alias("indexes"),
                 F.array_sort(F.collect_list("index_name")).alias("index_names"),
                 (F.size(F.collect_set(norm_incl)) == 1).alias("same_includes"))
            .filter(F.col("indexes") >= 2))


def redundant_prefix_indexes(index_catalog: DataFrame) -> DataFrame:
    """Enabled indexes whose key columns are a strict leading prefix of
    another enabled index on the same table.

    Each wider index is expanded into its strict prefixes (bounded by its key
    length) and equi-joined on the prefix, so no pairs of unrelated indexes
    of a table are ever formed. Primary keys and unique indexes are never
    reported as redundant.
    """
    enabled = _non_heap(index_catalog).filter(~F.col("is_disabled")).withColumn(
        "keys", _lower_list(F.col("key_columns")))
    narrow = (enabled.filter(~F.col("is_primary_key") & ~F.col("is_unique")
                             & (F.size("keys") > 0))
              .select(*TABLE_KEY, "index_id", "index_name", "keys"))
    # Strict prefix lengths 1..n-1; sequence() would count down for n = 1.
    lengths = F.when(F.size("keys") > 1, F.sequence(F.lit(1), F.size("keys") - 1)) \
        .otherwise(F.array().cast("array<int>"))
    wider = enabled.select(
        *TABLE_KEY, F.col("index_id").alias("wider_index_id"),
        F.col("index_name").alias("wider_index_name"),
        F.explode(F.transform(lengths, lambda k: F.slice("keys", 1, k))).alias("keys"))
    return (narrow.join(wider, [*TABLE_KEY, "keys"])
            .filter(F.col("index_id") != F.col("wider_index_id"))
            .select(*TABLE_KEY, "index_id", "index_name", "wider_index_id",
                    "wider_index_name"))


def missing_index_already_covered(details: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """Index suggestions that an existing enabled index already serves: its
    keys start with the wanted equality columns, in any order, followed by
    the inequality columns.

    Each enabled index is expanded into its (sorted leading set, following
    list) splits, bounded by the square of its key length, and equi-joined
    with the suggestions' (sorted equality set, inequality list); no
    suggestion is compared with unrelated indexes.
    """
    sug = details.select(
        "instance_id", "database_id", "index_handle", "statement",
        F.lower(name_part(F.col("statement"), 2)).alias("schema_l"),
        F.lower(name_part(F.col("statement"), 1)).alias("table_l"),
        F.array_sort(_lower_list(split_column_list(F.col("equality_columns")))).alias("eq"),
        _lower_list(split_column_list(F.col("inequality_columns"))).alias("ineq"))
    idx = (_non_heap(index_catalog).filter(~F.col("is_disabled"))
           .select("instance_id", "database_id", "index_id", "index_name",
                   F.lower("schema_name").alias("schema_l"),
                   F.lower("table_name").alias("table_l"),
                   _lower_list(F.col("key_columns")).alias("keys")))
    n = F.size("keys")
    splits = F.flatten(F.transform(
        F.sequence(F.lit(0), n), lambda e: F.transform(
            F.sequence(F.lit(0), n - e), lambda i: F.struct(
                F.array_sort(F.slice(F.col("keys"), 1, e)).alias("eq"),
                F.slice(F.col("keys"), e + 1, i).alias("ineq")))))
    idx_splits = idx.select("instance_id", "database_id", "index_id", "index_name",
                            "schema_l", "table_l", F.inline(splits)).distinct()
    keys = ["instance_id", "database_id", "schema_l", "table_l", "eq", "ineq"]
    matched = sug.join(idx_splits, keys)
    return (matched.groupBy("instance_id", "database_id", "index_handle", "statement")
            .agg(F.min(F.struct("index_id", "index_name")).alias("m"))
            .select("instance_id", "database_id", "index_handle", "statement",
                    F.col("m.index_id").alias("index_id"),
                    F.col("m.index_name").alias("index_name")))


def index_creation_plan(details: DataFrame, stats: DataFrame, index_catalog: DataFrame) -> DataFrame:
    """The CREATE INDEX command for each suggested index that no existing one serves.

    The keys are a suggestion's equality columns, then its other inequality columns, each
    part in ascending order. Suggestions for one table with the same keys make one index that
    includes the columns of all of them; their measures add up. Suggestions without a key
    column are left out. The index is named after their lowest handle.
    """
    covered = missing_index_already_covered(details, index_catalog).select("instance_id", "database_id", "index_handle")
    equal = quoted_columns(F.col("equality_columns"))
    keyed = missing_index_ranking(details, stats).join(covered, covered.columns, "left_anti").select(
        "instance_id", "database_id", "table_name", "index_handle", "improvement_measure",
        F.concat(equal, F.array_except(quoted_columns(F.col("inequality_columns")), equal)).alias("key_columns"),
        quoted_columns(F.col("included_columns")).alias("included"))
    merged = keyed.where(F.size("key_columns") > 0).groupBy("instance_id", "database_id", "table_name", "key_columns").agg(
        F.flatten(F.collect_set("included")).alias("included"), F.count("*").alias("suggestions"),
        F.sum("improvement_measure").alias("improvement_measure"), F.min("index_handle").alias("handle"))
    more = F.array_sort(F.array_except("included", "key_columns"))
    command = F.concat(
        F.lit("CREATE INDEX [IX_missing_"), F.col("handle").cast("string"), F.lit("] ON "), "table_name", F.lit(" ("),
        F.array_join("key_columns", ", "), F.lit(")"),
        F.when(F.size("included_columns") > 0, F.concat(F.lit(" INCLUDE ("), F.array_join("included_columns", ", "), F.lit(")")))
        .otherwise(F.lit("")), F.lit(";"))
    return merged.withColumn("included_columns", more).select(
        "instance_id", "database_id", "table_name", "key_columns", "included_columns", "suggestions", "improvement_measure",
        command.alias("command"))


def heap_tables(index_catalog: DataFrame, index_physical_stats: DataFrame) -> DataFrame:
    """Tables without a clustered index, with their heap pages at the table's
    latest fragmentation capture."""
    per_table = index_catalog.groupBy(*TABLE_KEY).agg(
        F.max("schema_name").alias("schema_name"), F.max("table_name").alias("table_name"),
        F.count_if(F.col("index_id") == 0).alias("heaps"),
        F.count_if(F.col("index_id") != 0).alias("nonclustered"))
    latest = (index_physical_stats.groupBy(*TABLE_KEY)
              .agg(F.max("captured_at").alias("latest")))
    heap_pages = (index_physical_stats.filter(F.col("index_id") == 0)
                  .join(latest, list(TABLE_KEY))
                  .filter(F.col("captured_at") == F.col("latest"))
                  .groupBy(*TABLE_KEY).agg(F.sum("page_count").alias("page_count")))
    return (per_table.filter(F.col("heaps") > 0)
            .join(heap_pages, list(TABLE_KEY), "left")
            .select(*TABLE_KEY, "schema_name", "table_name", "nonclustered", "page_count"))


def disabled_indexes(index_catalog: DataFrame) -> DataFrame:
    """Every disabled index with its table and key columns."""
    return index_catalog.filter(F.col("is_disabled")).select(
        "instance_id", "database_id", "schema_name", "table_name", "index_name",
        "type_desc", "key_columns")


def indexes_per_table(index_catalog: DataFrame, limit: int = 8) -> DataFrame:
    """Tables with more than ``limit`` non-heap indexes."""
    return (_non_heap(index_catalog).groupBy(*TABLE_KEY)
            .agg(F.max("schema_name").alias("schema_name"),
                 F.max("table_name").alias("table_name"),
                 F.count("*").alias("indexes"),
                 F.sum(F.size("key_columns")).cast("long").alias("key_column_total"))
            .filter(F.col("indexes") > limit))


def _norm(c):
    return F.lower(F.trim(F.col(c)))


def fleet_missing_index_patterns(details: DataFrame, stats: DataFrame,
                                 min_instances: int = 2) -> DataFrame:
    """Index suggestions that recur on several instances for the same table
    and columns (database name ignored)."""
    s = stats.withColumnRenamed("group_handle", "index_group_handle").select(
        "instance_id", "index_group_handle", improvement_measure().alias("measure"))
    schema_table = F.concat_ws(".", F.lower(F.trim(name_part(F.col("statement"), 2))),
                               F.lower(F.trim(name_part(F.col("statement"), 1))))
    pats = (details.join(s, ["instance_id", "index_group_handle"], "left")
            .select("instance_id", schema_table.alias("schema_table"),
                    _norm("equality_columns").alias("equality_columns"),
                    _norm("inequality_columns").alias("inequality_columns"),
                    _norm("included_columns").alias("included_columns"),
                    F.coalesce("measure", F.lit(0.0)).alias("measure")))
    return (pats.groupBy("schema_table", "equality_columns", "inequality_columns",
                         "included_columns")
            .agg(F.count_distinct("instance_id").alias("instances"),
                 F.count("*").alias("suggestions"), F.sum("measure").alias("total_measure"))
            .filter(F.col("instances") >= min_instances))
