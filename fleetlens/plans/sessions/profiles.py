"""Session statistics aggregated across snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.clocks import HOUR, age_seconds, floor_to_bucket, day_of
from fleetlens.functions.numbers import percent
from fleetlens.operators.joins import lookup_join
from fleetlens.plans.sessions.reports import (
    count_sessions,
    deduplicate_sessions,
    is_active,
    is_busy,
    is_idle_in_transaction,
    runtime,
)
from fleetlens.sources.landed import read_table

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
# Each HyperLogLog sketch has 2**14 buckets, which gives a standard error of 0.8 percent.
SKETCH_BITS = 14


def profile_waits(sessions: DataFrame) -> DataFrame:
    """Count active session observations per host, hour and wait event."""
    hour_key = ("host", "hour_start")
    event_key = ("wait_event_type", "wait_event")
    sessions = sessions.withColumn("hour_start", floor_to_bucket("clock", HOUR))
    snapshot_counts = sessions.groupBy(*hour_key).agg(
        F.count_distinct("clock").alias("snapshots")
    )
    wait_counts = (
        deduplicate_sessions(sessions.where(is_active()), "hour_start", *event_key)
        .groupBy(*hour_key, *event_key)
        .agg(F.count("*").alias("observations"))
    )
    hourly_total = F.sum("observations").over(Window.partitionBy(*hour_key))
    return wait_counts.join(snapshot_counts, list(hour_key)).select(
        *wait_counts.columns,
        (F.col("observations") / F.col("snapshots")).alias("avg_sessions"),
        percent("observations", hourly_total).alias("percent"),
    )


def measure_saturation(
    sessions: DataFrame, max_connections: int, warn_percent: float
) -> DataFrame:
    """Compute client connection usage relative to ``max_connections`` per host and day."""
    is_client = F.col("backend_type") == "client backend"
    usage_percent = 100 * F.col("connections") / max_connections
    return (
        count_sessions(sessions, is_client, "connections")
        .groupBy("host", day_of().alias("day"))
        .agg(
            F.count("*").alias("snapshots"),
            F.max("connections").alias("peak"),
            F.max_by("clock", F.struct("connections", -F.col("clock"))).alias(
                "peak_clock"
            ),
            F.avg(usage_percent).alias("avg_percent"),
            F.count_if(usage_percent > warn_percent).alias("saturated"),
        )
    )


def find_long_transactions(sessions: DataFrame, max_seconds: int) -> DataFrame:
    """Return the transactions that were older than ``max_seconds`` when last seen.

    Long transactions are rare, so a semi join filters to their rows before the aggregation.
    """
    transaction_key = ("host", "pid", "xact_start")
    in_transaction = sessions.where(F.col("xact_start").isNotNull())
    long_running = in_transaction.where(age_seconds("xact_start") > max_seconds)
    observations = lookup_join(
        in_transaction,
        long_running.select(*transaction_key).distinct(),
        transaction_key,
        "left_semi",
    )
    return (
        deduplicate_sessions(observations, "xact_start", "state", "query")
        .groupBy(*transaction_key)
        .agg(
            F.min("clock").alias("first_seen"),
            F.max("clock").alias("last_seen"),
            age_seconds("xact_start", F.max("clock")).alias("age"),
            F.count("*").alias("snapshots"),
            F.count_if(is_idle_in_transaction()).alias("idle_snapshots"),
            F.max_by("state", "clock").alias("last_state"),
            F.max_by("query", "clock").alias("last_query"),
        )
    )


def estimate_runtimes(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 runtimes per database and day with mergeable quantile sketches."""
    running = sessions.where(is_active() & F.col("query_start").isNotNull())
    quantiles = F.percentile_approx("runtime", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        deduplicate_sessions(running, "datname", runtime())
        .groupBy("datname", day_of().alias("day"))
        .agg(
            F.count("*").alias("observations"),
            *[quantiles[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])],
            F.max("runtime").alias("max_runtime"),
        )
    )


def estimate_distinct_statements(sessions: DataFrame) -> DataFrame:
    """Estimate distinct query counts per host and day, per day (null host) and overall (both null).

    Query text is hashed before any shuffle, and the rollup merges the per-host daily sketches.
    """
    query_hashes = deduplicate_sessions(
        sessions.where(F.col("query") != ""), F.xxhash64("query").alias("id")
    )
    return (
        query_hashes.groupBy(day_of().alias("day"), "host")
        .agg(
            F.count("*").alias("seen"),
            F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
        )
        .rollup("day", "host")
        .agg(
            F.sum("seen").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_queries"),
        )
        .select("host", "day", "observations", "distinct_queries")
    )


def find_frequent_statements(sessions: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for queries seen in at least ``min_share`` of all non-idle sessions."""
    busy_sessions = deduplicate_sessions(
        sessions.where(is_busy() & F.col("query").isNotNull()), "query"
    )
    counts = busy_sessions.groupBy("query").agg(F.count("*").alias("estimate"))
    return counts.withColumn(
        "observations", counts.agg(F.sum("estimate")).scalar()
    ).where(F.col("estimate") / F.col("observations") >= min_share)


def wait_event_profile(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Report wait events of active sessions per host and hour; a null event means not waiting."""
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    return profile_waits(sessions)


def connection_saturation(
    spark: SparkSession,
    source: str,
    max_connections: int = 110,
    warn_percent: float = 90,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Report how close client connections came to the server's limit per host and day."""
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    return measure_saturation(sessions, max_connections, warn_percent)


def long_transactions(
    spark: SparkSession,
    source: str,
    max_seconds: int = 5 * HOUR,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Report transactions that stayed open long enough to delay vacuum cleanup."""
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    return find_long_transactions(sessions, max_seconds)


def runtime_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate runtime percentiles of active statements per database and day."""
    return estimate_runtimes(read_table(spark, source, "session_snapshots"))


def distinct_statement_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct statement counts, which determine per-statement series cardinality."""
    return estimate_distinct_statements(read_table(spark, source, "session_snapshots"))


def frequent_statements(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent statements in non-idle sessions across the fleet."""
    return find_frequent_statements(
        read_table(spark, source, "session_snapshots"), min_share
    )
