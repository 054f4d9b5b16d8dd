"""Per-sample threshold checks, and time series helpers for tuning the thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE
from fleetlens.functions.columns import literal_map
from fleetlens.operators.intervals import flag_to_periods
from fleetlens.operators.ordered import join_as_of
from fleetlens.operators.series import deduplicate_keep_first, with_rolling_aggregates
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SERIES_KEY, SNAPSHOT_KEY

# Maps each item key to its breach direction ("above" or "below") and threshold.
Limits = Mapping[str, tuple[str, float]]

DEFAULT_LIMITS: Limits = {
    "pgsql.connections.percent": ("above", 90),
    "pgsql.bloat.ratio": ("above", 0.2),
    "pgsql.replication.lag": ("above", 300),
    "pgsql.oldest.xid_age": ("above", 18_000_000),
    "pgsql.oldest.query_time": ("above", 18_000),
    "pgsql.oldest.transaction_time": ("above", 18_000),
    "pgsql.prepared.oldest": ("above", 60),
    "pgsql.checkpoint.wal_per_hour": ("above", 12),
    "pgsql.archive.backlog": ("above", 2),
    "pgsql.cache.hit": ("below", 80),
    "vfs.percent_free": ("below", 10),
    "vfs.inode_percent_free": ("below", 10),
    "pgsql.uptime": ("below", 600),
    "system.uptime": ("below", 300),
}


def numeric_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, then drop those without a numeric value."""
    return deduplicate_keep_first(samples, ["value_num"]).where(
        F.col("value_num").isNotNull()
    )


def has_limit(limits: Limits) -> Column:
    """Return whether a sample's metric has a configured limit."""
    return F.col("item_key").isin(*limits)


def check_limits(samples: DataFrame, limits: Limits) -> DataFrame:
    """Add ``direction``, ``threshold`` and a ``breached`` flag to each numeric sample."""
    for key, (direction, _) in limits.items():
        if direction not in ("above", "below"):
            raise ValueError(
                f"The limit of {key} must be 'above' or 'below', not {direction!r}"
            )
    key = F.col("item_key")
    value = F.col("value_num")
    threshold = F.col("threshold")
    directions = literal_map({name: limit[0] for name, limit in limits.items()})
    thresholds = literal_map({name: float(limit[1]) for name, limit in limits.items()})
    breached = F.when(F.col("direction") == "above", value > threshold).otherwise(
        value < threshold
    )
    with_limits = samples.withColumns(
        {"direction": directions[key], "threshold": thresholds[key]}
    )
    return with_limits.withColumn("breached", breached)


def align_series(samples: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """As-of join each left sample to the last known value of the right series on the same host."""

    def select_series(key: str, value_col: str) -> DataFrame:
        numeric_df = numeric_samples(samples.where(F.col("item_key") == key))
        return numeric_df.select(*SNAPSHOT_KEY, F.col("value_num").alias(value_col))

    right_df = select_series(right_key, "right_value").withColumn(
        "right_clock", F.col("clock")
    )
    aligned_df = join_as_of(select_series(left_key, "left_value"), right_df, ["host"])
    return aligned_df.select(*SNAPSHOT_KEY, "left_value", "right_clock", "right_value")


def _read_and_check_limits(
    spark: SparkSession, source: str, limits: Limits
) -> DataFrame:
    samples = read_table(spark, source, "agent_samples").where(has_limit(limits))
    return check_limits(numeric_samples(samples), limits)


def threshold_breaches(
    spark: SparkSession, source: str, limits: Limits | None = None
) -> DataFrame:
    """Return every sample that breaches its metric's threshold."""
    checked_df = _read_and_check_limits(spark, source, limits or DEFAULT_LIMITS)
    return checked_df.where("breached").drop("breached")


def threshold_problems(
    spark: SparkSession, source: str, limits: Limits | None = None
) -> DataFrame:
    """Merge consecutive breaches into one problem, closed by the next non-breaching sample."""
    checked_df = _read_and_check_limits(spark, source, limits or DEFAULT_LIMITS)
    return flag_to_periods(checked_df, SERIES_KEY, "breached")


def rolling_extremes(spark: SparkSession, source: str) -> DataFrame:
    """Add each series' rolling 5-minute maximum and 16-minute minimum, for tuning rules."""
    numeric_df = numeric_samples(read_table(spark, source, "agent_samples"))
    return with_rolling_aggregates(
        numeric_df, SERIES_KEY, max_5m=(F.max, 5 * MINUTE), min_16m=(F.min, 16 * MINUTE)
    )


def align_last_value(
    spark: SparkSession,
    source: str,
    left_key: str = "pgsql.replication.lag",
    right_key: str = "pgsql.connections.percent",
) -> DataFrame:
    """Align two series with different sampling intervals so that a rule can evaluate both."""
    return align_series(read_table(spark, source, "agent_samples"), left_key, right_key)
