"""Recorded queries and plans: history, regressions, forced plans, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_KEY = ("instance_id", "database_id", "query_id")


def query_plan_history(store_queries: DataFrame, store_plans: DataFrame) -> DataFrame:
    """One row per recorded plan with its query and query text; plans of
    missing queries and queries without plans are dropped."""
    q = store_queries.select(*QUERY_KEY, "query_text_id", "query_sql_text", "query_hash",
                             F.col("last_execution_time").alias("query_last_execution_time"))
    p = store_plans.select(*QUERY_KEY, "plan_id", "query_plan", "is_forced_plan",
                           "count_executions", "avg_duration", "avg_cpu_time",
                           "first_execution_time",
                           F.col("last_execution_time").alias("plan_last_execution_time"))
    return p.join(q, list(QUERY_KEY)).select(
        *QUERY_KEY, "plan_id", "query_text_id", "query_sql_text", "query_hash",
        "query_last_execution_time", "query_plan", "is_forced_plan", "count_executions",
        "avg_duration", "avg_cpu_time", "first_execution_time", "plan_last_execution_time")


def plan_regressions(store_queries: DataFrame, store_plans: DataFrame,
                     ratio: float = 2) -> DataFrame:
    """Queries whose slowest executed plan is over ``ratio`` times slower than
    their fastest; ``regressed`` when the slow plan ran more recently."""
    ran = store_plans.filter((F.col("count_executions") > 0)
                             & F.col("avg_duration").isNotNull())
    plan = F.struct("avg_duration", "plan_id", "last_execution_time")
    per = ran.groupBy(*QUERY_KEY).agg(
        F.count("*").alias("plans"),
        F.min(F.struct("avg_duration", "plan_id", "last_execution_time")).alias("best"),
        F.max_by(plan, F.struct(F.col("avg_duration"), -F.col("plan_id"))).alias("worst"))
    texts = store_queries.select(*QUERY_KEY, "query_sql_text")
    return (per.filter(F.col("plans") >= 2)
            .select(*QUERY_KEY,
                    F.col("best.plan_id").alias("best_plan_id"),
                    F.col("best.avg_duration").alias("best_avg_duration"),
                    F.col("worst.plan_id").alias("worst_plan_id"),
                    F.col("worst.avg_duration").alias("worst_avg_duration"),
                    F.try_divide("worst.avg_duration", "best.avg_duration").alias("ratio"),
                    (F.col("worst.last_execution_time") > F.col("best.last_execution_time"))
                    .alias("regressed"))
            .filter(F.col("ratio") > ratio)
            .join(texts, list(QUERY_KEY), "left")
            .select(*QUERY_KEY, "query_sql_text", "best_plan_id", "best_avg_duration",
                    "worst_plan_id", "worst_avg_duration", "ratio", "regressed"))


def plan_count_per_query(store_plans: DataFrame) -> DataFrame:
    """Plans per query with their spread of executions and duration."""
    return store_plans.groupBy(*QUERY_KEY).agg(
        F.count("*").alias("plans"), F.sum("count_executions").alias("executions"),
        F.min("avg_duration").alias("min_avg_duration"),
        F.max("avg_duration").alias("max_avg_duration"),
        F.count_if(F.col("is_forced_plan")).alias("forced_plans"))


def forced_plan_audit(store_plans: DataFrame) -> DataFrame:
    """Forced plans whose query has another plan with a lower duration."""
    best = (store_plans.filter(F.col("avg_duration").isNotNull()).groupBy(*QUERY_KEY)
            .agg(F.min(F.struct("avg_duration", "plan_id")).alias("best")))
    forced = store_plans.filter(F.col("is_forced_plan"))
    return (forced.join(best, list(QUERY_KEY))
            .filter(F.col("avg_duration") > F.col("best.avg_duration"))
            .select(*QUERY_KEY, "plan_id", "avg_duration",
                    F.col("best.plan_id").alias("best_plan_id"),
                    F.col("best.avg_duration").alias("best_avg_duration")))


def orphan_plans(store_plans: DataFrame, store_queries: DataFrame) -> DataFrame:
    """Recorded plans whose query is no longer in the query store."""
    return (store_plans.join(store_queries.select(*QUERY_KEY), list(QUERY_KEY), "left_anti")
            .select("instance_id", "database_id", "plan_id", "query_id", "count_executions",
                    "last_execution_time"))


def query_hash_groups(store_queries: DataFrame) -> DataFrame:
    """Query hashes shared by two or more recorded queries of one database."""
    return (store_queries.groupBy("instance_id", "database_id", "query_hash")
            .agg(F.count("*").alias("queries"),
                 F.count_distinct("query_sql_text").alias("distinct_texts"),
                 F.sort_array(F.collect_list("query_id")).alias("query_ids"))
            .filter(F.col("queries") >= 2))
