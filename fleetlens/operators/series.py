"""Operators on time series: rows that share ``keys``, ordered by ``clock``.

Except for the two deduplication functions, they expect at most one row per series and clock.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY, floor_to_bucket
from fleetlens.operators.ordered import look_ahead, look_back, nearest
from fleetlens.sources.schemas import SERIES_KEY, VALUE_COLUMNS


def has_value() -> Column:
    """Return whether a sample has a numeric or text value."""
    return F.col("value_num").isNotNull() | F.col("value_text").isNotNull()


def deduplicate_keep_first(
    samples: DataFrame, values: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate the agent feed, keeping the row with the lowest ``seq`` per series and clock."""
    first_values = [F.min_by(name, "seq").alias(name) for name in values]
    # Spark uses sort aggregation for strings; clocks compare faster than names with shared prefixes.
    return (
        samples.groupBy("clock", *SERIES_KEY)
        .agg(*first_values)
        .select(*SERIES_KEY, "clock", *values)
    )


def deduplicate_keep_last(
    history: DataFrame, values: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Deduplicate stored history, keeping the row with the highest ``seq`` per item and clock."""
    last_values = [F.max_by(name, "seq").alias(name) for name in values]
    return history.groupBy("itemid", "clock").agg(*last_values)


def with_previous(
    samples: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding row's ``clock`` and ``columns``, or null for the first row."""
    return look_back(samples, keys, previous=nearest(F.struct("clock", *columns)))


def counter_increase(name: str) -> Column:
    """Return a counter's increase since ``previous``, or null for a first row or after a reset."""
    previous_value = F.col("previous")[name]
    return F.when(F.col(name) >= previous_value, F.col(name) - previous_value)


def elapsed_seconds() -> Column:
    """Return the seconds elapsed since ``previous``."""
    return F.col("clock") - F.col("previous.clock")


def rate_per_second(name: str) -> Column:
    """Return a counter's increase per second since ``previous``."""
    return F.try_divide(counter_increase(name), elapsed_seconds())


def differs_from_previous(columns: Sequence[str]) -> Column:
    """Return whether any column differs from ``previous`` (null-safe); false for a first row."""
    previous_values = F.struct(
        *[F.col("previous")[name].alias(name) for name in columns]
    )
    return F.col("previous").isNotNull() & (F.struct(*columns) != previous_values)


def counter_to_rate(
    samples: DataFrame, keys: Sequence[str], value: str = "value_num"
) -> DataFrame:
    """Convert a counter to a rate. First samples and resets are dropped but set the baseline."""
    rates = with_previous(samples, keys, [value]).withColumn(
        value, rate_per_second(value)
    )
    return rates.where(F.col(value).isNotNull()).drop("previous")


def with_rolling_aggregates(
    samples: DataFrame,
    keys: Sequence[str],
    value: str = "value_num",
    **windows: tuple[Callable[[str], Column], int],
) -> DataFrame:
    """Add one column per ``name=(aggregate, seconds)``, computed over ``(clock - seconds, clock]``.

    Each series is partitioned into slices of one day, or of the longest window if that is longer.
    Samples at the end of a slice are replicated into the next one to complete its first windows.
    """
    max_lookback = max(seconds for _, seconds in windows.values())
    span = max(DAY, max_lookback)
    source_slice = floor_to_bucket("clock", span)
    slices = F.array_distinct(
        F.array(source_slice, floor_to_bucket(F.col("clock") + max_lookback - 1, span))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("clock")
    rolling_columns = {
        name: aggregate(value).over(slice_window.rangeBetween(1 - seconds, 0))
        for name, (aggregate, seconds) in windows.items()
    }
    replicated = samples.withColumn("_slice", F.explode(slices))
    return (
        replicated.withColumns(rolling_columns)
        .where(F.col("_slice") == source_slice)
        .drop("_slice")
    )


def value_summary(value: str = "value_num") -> list[Column]:
    """Return the trend aggregates: ``num``, ``value_min``, ``value_avg`` and ``value_max``."""
    return [
        F.count(value).alias("num"),
        F.min(value).alias("value_min"),
        F.avg(value).alias("value_avg"),
        F.max(value).alias("value_max"),
    ]


def downsample(
    samples: DataFrame, keys: Sequence[str], seconds: int, value: str = "value_num"
) -> DataFrame:
    """Compute the count, minimum, mean and maximum for each non-empty ``bucket`` of a series."""
    non_null_samples = samples.where(F.col(value).isNotNull())
    bucket = floor_to_bucket("clock", seconds).alias("bucket")
    return non_null_samples.groupBy(*keys, bucket).agg(*value_summary(value))


def find_gaps(
    samples: DataFrame, keys: Sequence[str], seconds: int, as_of: int
) -> DataFrame:
    """Find gaps longer than ``seconds`` in each series, starting when that threshold is reached.

    ``end_clock`` is the clock of the next sample, or null if the gap is still open at ``as_of``.
    Duplicate clocks do not affect the result. No such gap fits inside a bucket of ``seconds``, so
    only the first and last clock of each bucket are shuffled.
    """
    buckets = samples.groupBy(
        *keys, floor_to_bucket("clock", seconds).alias("_bucket")
    ).agg(
        F.min("clock").alias("clock"), (F.max("clock") + seconds).alias("start_clock")
    )
    return (
        look_ahead(buckets, keys, end_clock=nearest("clock"))
        .where(F.coalesce("end_clock", F.lit(as_of)) > F.col("start_clock"))
        .select(*keys, "start_clock", "end_clock")
    )
