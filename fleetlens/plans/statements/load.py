"""Statement cost between snapshots and across the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import percent
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.series import elapsed_seconds, counter_increase, with_previous
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

STATEMENT_ID = ("queryid", "dbid", "userid")


def compute_interval_load(stats: DataFrame) -> DataFrame:
    """Compute each statement's call and time deltas between snapshots, dropping counter resets."""
    counters = ("calls", "total_exec_time")
    samples = stats.select(*SNAPSHOT_KEY, *STATEMENT_ID, *counters).distinct()
    return (
        with_previous(samples, ["host", *STATEMENT_ID], counters)
        .select(
            *SNAPSHOT_KEY,
            *STATEMENT_ID,
            elapsed_seconds().alias("seconds"),
            counter_increase("calls").alias("calls_delta"),
            counter_increase("total_exec_time").alias("time_delta"),
        )
        .dropna(subset=["calls_delta", "time_delta"])
        .withColumn("mean_ms", F.try_divide("time_delta", "calls_delta"))
    )


def rank_across_fleet(stats: DataFrame, limit: int) -> DataFrame:
    """Return the top queries by total execution time, using each host's latest snapshot."""
    latest_snapshots = stats.groupBy("host").agg(F.max("clock").alias("clock"))
    query_totals = optimization_barrier(
        lookup_join(
            stats.where(F.col("query").isNotNull()),
            latest_snapshots,
            SNAPSHOT_KEY,
            "left_semi",
        )
        .select("host", *STATEMENT_ID, "query", "calls", "total_exec_time")
        .distinct()
        .groupBy("query")
        .agg(
            F.count_distinct("host").alias("hosts"),
            F.sum("calls").alias("calls"),
            F.sum("total_exec_time").alias("total_ms"),
        )
    )
    # Round totals to the microsecond so that floating-point summation order cannot break ties.
    with_sort_key = query_totals.select(
        (-F.round("total_ms", 3)).alias("cost_order"), "*"
    )
    top_queries = with_sort_key.orderBy("cost_order", "query").limit(limit)
    collected = top_queries.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("top")
    )
    return (
        collected.select(F.posexplode("top").alias("place", "text"))
        .select((F.col("place") + 1).alias("pos"), "text.*")
        .drop("cost_order")
        .withColumn("mean_ms", F.try_divide("total_ms", "calls"))
        .withColumn(
            "percent", percent("total_ms", query_totals.agg(F.sum("total_ms")).scalar())
        )
    )


def statement_interval_load(spark: SparkSession, source: str) -> DataFrame:
    """Convert cumulative statement counters to call and execution time deltas between snapshots."""
    return compute_interval_load(read_table(spark, source, "statement_stats"))


def fleet_top_statements(
    spark: SparkSession, source: str, limit: int = 50
) -> DataFrame:
    """Rank queries by total execution time across all hosts to identify tuning candidates."""
    return rank_across_fleet(read_table(spark, source, "statement_stats"), limit)
