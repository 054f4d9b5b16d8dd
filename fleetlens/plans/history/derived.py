"""Time series derived from the full ingested feed.

These are the batch equivalents of the feed's streaming jobs. They also include late-arriving
samples that a stream would drop, so use them for backfills.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clocks import MINUTE
from fleetlens.operators import series
from fleetlens.operators.heartbeat import discard_unchanged
from fleetlens.operators.timeframes import resolve_as_of
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SERIES_KEY, VALUE_COLUMNS


def changes_and_rates(samples: DataFrame) -> DataFrame:
    """Add a ``changed`` flag and a per-second ``rate``, both relative to the previous sample."""
    derived_columns = {
        "changed": series.differs_from_previous(VALUE_COLUMNS),
        "rate": series.rate_per_second("value_num"),
    }
    return (
        series.with_previous(samples, SERIES_KEY, VALUE_COLUMNS)
        .withColumns(derived_columns)
        .drop("previous")
    )


def _read_values(spark: SparkSession, source: str) -> DataFrame:
    return series.deduplicate_keep_first(
        read_table(spark, source, "agent_samples")
    ).where(series.has_value())


def feed_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the change flag and per-second rate for every sample in the feed."""
    return changes_and_rates(_read_values(spark, source)).drop(*VALUE_COLUMNS)


def feed_thinned(
    spark: SparkSession, source: str, heartbeat: int = 5 * MINUTE
) -> DataFrame:
    """Keep samples whose value changed, plus unchanged values once per heartbeat interval."""
    return discard_unchanged(
        _read_values(spark, source), SERIES_KEY, VALUE_COLUMNS, heartbeat
    )


def feed_downsampled(
    spark: SparkSession, source: str, bucket: int = 10 * MINUTE
) -> DataFrame:
    """Downsample each numeric series to its count, minimum, mean and maximum per time bucket."""
    numeric_samples = series.deduplicate_keep_first(
        read_table(spark, source, "agent_samples"), ["value_num"]
    )
    return series.downsample(numeric_samples, SERIES_KEY, bucket)


def feed_silences(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Find the gaps in every series. Pass ``as_of`` to also detect an ongoing fleet-wide gap."""
    samples = read_table(spark, source, "agent_samples")
    as_of = resolve_as_of(samples, as_of)
    return series.find_gaps(
        samples.where(samples["clock"] <= as_of), SERIES_KEY, seconds, as_of
    )
