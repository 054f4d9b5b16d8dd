"""Lightweight per-series models, fitted with mergeable aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row
from fleetlens.operators.series import deduplicate_keep_first, deduplicate_keep_last
from fleetlens.operators.timeframes import bounds, resolve_as_of
from fleetlens.plans.catalog.items import Catalog
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.versioned import overwrite_table
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SERIES_KEY

FREE_SPACE_KEY = "vfs.percent_free"

# A decline in free space of less than this many percentage points per day is treated as flat.
FLAT_SLOPE_THRESHOLD = 0.001


def _get_numeric_history(history: DataFrame, catalog: Catalog) -> DataFrame:
    catalog_history = lookup_join(
        history, catalog.items.select("itemid"), ["itemid"], "left_semi"
    )
    return deduplicate_keep_last(catalog_history, ["value_num"]).where(
        F.col("value_num").isNotNull()
    )


def fit_free_space(history: DataFrame, catalog: Catalog, as_of: int) -> DataFrame:
    """Fit a per-host linear regression of free space on time in days, up to ``as_of``."""
    catalog = catalog.where(F.col("item_key") == FREE_SPACE_KEY)
    days = (F.col("clock") - as_of) / DAY
    return (
        catalog.describe(
            _get_numeric_history(history.where(F.col("clock") <= as_of), catalog)
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("points"),
            F.regr_slope("value_num", days).alias("slope_per_day"),
            F.regr_intercept("value_num", days).alias("free_now"),
        )
        .where(F.col("points") >= 2)
        .withColumn("as_of", F.lit(as_of).cast("long"))
    )


def forecast_days_left(trends: DataFrame, limit: float) -> DataFrame:
    """Add the days until each trend reaches ``limit``: 0 if it has, null if it never will."""
    free = F.col("free_now")
    slope = F.col("slope_per_day")
    days_left = F.when(free <= limit, 0.0).when(
        slope < -FLAT_SLOPE_THRESHOLD, (limit - free) / slope
    )
    return trends.withColumn("days_left", days_left)


def fit_baselines(history: DataFrame, catalog: Catalog, min_points: int) -> DataFrame:
    """Compute the mean and standard deviation of each non-constant gauge with enough samples.

    Items with preprocessing steps are excluded because their history differs from the raw feed.
    """
    gauges = catalog.where(F.zeroifnull(F.array_size("steps")) == 0)
    is_usable = (F.count("*") >= min_points) & (F.min("value_num") < F.max("value_num"))
    models = (
        _get_numeric_history(history, gauges)
        .groupBy("itemid")
        .agg(
            F.avg("value_num").alias("baseline"),
            F.stddev_samp("value_num").alias("deviation"),
            is_usable.alias("usable"),
        )
        .where("usable")
    )
    baselines = first_row(gauges.describe(models, "item_key"), SERIES_KEY, ["itemid"])
    return baselines.select(*SERIES_KEY, "baseline", "deviation")


def score_samples(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``score``, the z-score of each sample against the baseline of its series."""
    z_score = F.try_divide(F.col("value_num") - F.col("baseline"), "deviation")
    return lookup_join(
        deduplicate_keep_first(samples, ["value_num"]), baselines, SERIES_KEY
    ).withColumn("score", z_score)


def disk_space_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: int | None = None,
    limit: float = 10,
) -> DataFrame:
    """Predict when each host's free space reaches the limit, and write ``free_space_lines``."""
    history = read_table(spark, source, "item_history")
    trends = fit_free_space(
        history, Catalog.read(spark, source), resolve_as_of(history, as_of)
    )
    saved_trends = overwrite_table(
        trends, f"{resolve_output_folder(spark, output)}/free_space_lines"
    )
    return forecast_days_left(saved_trends, limit).drop("as_of")


def metric_anomalies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_score: float = 4,
    min_points: int = 20,
) -> DataFrame:
    """Detect anomalous samples by z-score, and write the baselines to ``gauge_baselines``.

    Baselines are fitted only on history that predates the feed, which prevents data leakage.
    """
    samples = read_table(spark, source, "agent_samples")
    training_history = read_table(spark, source, "item_history").where(
        F.col("clock") < bounds(samples)[0]
    )
    baselines = fit_baselines(training_history, Catalog.read(spark, source), min_points)
    saved_baselines = overwrite_table(
        baselines, f"{resolve_output_folder(spark, output)}/gauge_baselines"
    )
    return score_samples(samples, saved_baselines).where(F.abs("score") > max_score)
