"""Log analysis for slow statements and failovers."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import HOUR, MINUTE, floor_to_bucket, parse_utc
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join
from fleetlens.plans.clusters.leadership import get_promotions, filter_scoped_events
from fleetlens.plans.logs.events import (
    LOG_LINE_KEY,
    TIMESTAMP_PATTERN,
    assemble_events,
    get_continuation_lines,
    parse_lines,
    with_headers,
)
from fleetlens.sources.landed import read_table

ERROR_LEVELS = ("ERROR", "FATAL", "PANIC")

_DURATION_PATTERN = r"^(?:00000: )?duration: (\d+(?:\.\d+)?) ms"
_STATEMENT_PATTERN = "^(?:00000: )?statement: "
# Applied in order: string literals, numbers and bind parameters, whitespace, value lists.
_NORMALIZATION_RULES = (
    (r"(?:'[^']*+')++", "?"),
    (r"(?<![\w$.])[\d$][\w$.]*+", "?"),
    (r"[ \t\r\n]++", " "),
    (r"\?(?:, ?\?)++", "?"),
)


def normalize_statement(statement: Column) -> Column:
    """Replace each value or value list with ``?``, collapse whitespace and lowercase the result."""
    for pattern, replacement in _NORMALIZATION_RULES:
        statement = F.regexp_replace(statement, pattern, replacement)
    return F.translate(
        F.trim(statement), string.ascii_uppercase, string.ascii_lowercase
    )


def count_normalized_statements(events: DataFrame) -> DataFrame:
    """Aggregate executions, hosts, users and time range per database and normalized statement."""
    is_statement = (F.col("source") == "postgres") & (F.col("level") == "LOG")
    normalized = normalize_statement(
        F.regexp_replace("message", _STATEMENT_PATTERN, "")
    ).alias("shape")
    return (
        events.where(is_statement & F.col("message").rlike(_STATEMENT_PATTERN))
        .groupBy("datname", normalized, "host", "usename")
        .agg(
            F.count("*").alias("n"),
            F.min("logged_at").alias("a"),
            F.max("logged_at").alias("z"),
        )
        .groupBy("datname", "shape")
        .agg(
            F.sum("n").alias("executions"),
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("usename").alias("users"),
            F.min("a").alias("first_seen"),
            F.max("z").alias("last_seen"),
        )
    )


def summarize_slow_statements(lines: DataFrame, min_ms: float) -> DataFrame:
    """Compute the hourly count, sum and maximum of logged durations of at least ``min_ms``."""
    headers = with_headers(lines.where(F.col("line").contains("duration: ")))
    hour = F.timestamp_seconds(
        floor_to_bucket(F.unix_seconds("header.logged_at"), HOUR)
    )
    duration = F.regexp_extract("header.message", _DURATION_PATTERN, 1).try_cast(
        "double"
    )
    return (
        headers.where(
            (F.col("header.source") == "postgres") & (F.col("header.level") == "LOG")
        )
        .select(
            *LOG_LINE_KEY,
            "header.datname",
            hour.alias("hour_start"),
            duration.alias("ms"),
        )
        .where(F.col("ms") >= min_ms)
        .distinct()
        .groupBy("host", "datname", "hour_start")
        .agg(
            F.count("*").alias("slow_count"),
            F.sum("ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
        )
    )


def count_errors_per_second(lines: DataFrame) -> DataFrame:
    """Count ``errors`` per host and epoch second (``logged``)."""
    level = F.regexp_extract("line", " ([A-Z]+):", 1)
    logged_at = parse_utc(
        F.regexp_extract("line", rf"^\[(?:postgres|patroni)\] ({TIMESTAMP_PATTERN})", 1)
    )
    return (
        lines.where(level.isin(*ERROR_LEVELS))
        .select(*LOG_LINE_KEY, F.unix_seconds(logged_at).alias("logged"))
        .where(F.col("logged").isNotNull())
        .groupBy("host", "logged")
        .agg(F.count_distinct("file", "line_no").alias("errors"))
    )


def count_errors_around_promotions(
    events: DataFrame, lines: DataFrame, margin: int
) -> DataFrame:
    """For each promotion, count the errors on its cluster's hosts within ``margin`` seconds of it.

    The range join is implemented as an equi-join on time buckets. Both sides contain distinct
    seconds, so the fan-out per error is bounded regardless of cluster activity. A host's errors
    are duplicated only for those of its clusters that have a promotion nearby in time.
    """
    events = filter_scoped_events(events)
    promotions = get_promotions(events)
    bucket_width = 2 * margin + 1
    boundary_buckets = [
        floor_to_bucket(F.col("clock") + offset, bucket_width)
        for offset in (-margin, margin)
    ]
    promotion_times = (
        promotions.select("scope", "clock")
        .distinct()
        .withColumn("bucket", F.explode(F.array_distinct(F.array(*boundary_buckets))))
    )
    errors = optimization_barrier(count_errors_per_second(lines)).withColumn(
        "bucket", floor_to_bucket("logged", bucket_width)
    )
    members = events.select("host", "scope").distinct()
    error_buckets = lookup_join(
        errors.select("host", "bucket").distinct(), members, ["host"]
    )
    matched_buckets = lookup_join(
        error_buckets, promotion_times, ["scope", "bucket"], "left_semi"
    )
    error_counts = (
        lookup_join(
            lookup_join(errors, matched_buckets, ["host", "bucket"]),
            promotion_times,
            ["scope", "bucket"],
        )
        .where(F.abs(F.col("logged") - F.col("clock")) <= margin)
        .groupBy("scope", "clock")
        .agg(
            F.sum("errors").alias("errors"),
            F.count_distinct("host").alias("hosts_with_errors"),
            F.min("logged").alias("first_error"),
        )
    )
    promotions_with_counts = lookup_join(
        promotions, error_counts, ["scope", "clock"], "left"
    )
    return promotions_with_counts.fillna(0, ["errors", "hosts_with_errors"])


def slow_log_summary(
    spark: SparkSession, source: str, min_ms: float = 5_000
) -> DataFrame:
    """Summarize logged statements that took at least ``min_ms`` per host, database and hour."""
    return summarize_slow_statements(read_table(spark, source, "log_lines"), min_ms)


def failover_log_errors(
    spark: SparkSession, source: str, margin: int = 5 * MINUTE
) -> DataFrame:
    """Count the errors logged around each promotion to identify problematic failovers."""
    events = read_table(spark, source, "cluster_events")
    return count_errors_around_promotions(
        events, read_table(spark, source, "log_lines"), margin
    )


def logged_statement_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Profile the workload by counting normalized statements in the statement log."""
    parsed = optimization_barrier(parse_lines(read_table(spark, source, "log_lines")))
    return count_normalized_statements(
        assemble_events(parsed, get_continuation_lines(parsed))
    )
