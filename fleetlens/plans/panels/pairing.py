"""Panels built from one query text series and one duration series per statement."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.keys import parameter_text
from fleetlens.operators.ranking import latest_row, top_k
from fleetlens.operators.timeframes import filter_recent, resolve_as_of
from fleetlens.plans.catalog.items import (
    APPLICATION_TAG,
    Catalog,
    has_tag,
    in_application,
)
from fleetlens.plans.panels.dumps import LOOK_BACK
from fleetlens.sources.landed import read_table

# The application name, or "Application" tag value, that identifies per-statement items.
APPLICATION = "Postgres Stat Activity"

PANEL_SIZE = 50


def get_latest_values(
    samples: DataFrame, series_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each series' latest text as ``query`` and latest numeric value as ``duration``."""

    def get_latest(value_col: str, alias: str) -> DataFrame:
        latest = latest_row(samples.where(F.col(value_col).isNotNull()), series_key)
        return latest.select("host", "item_key", F.col(value_col).alias(alias))

    return get_latest("value_text", "query"), get_latest("value_num", "duration")


def _top_k_candidates(
    queries: DataFrame, durations: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``limit`` distinct queries and durations per key in panel order, with counts.

    Lower-ranked values are safe to prune: any pair they form is outranked by ``limit`` other pairs.
    """
    queries = queries.groupBy(*keys, "query").agg(F.count("*").alias("queries"))
    durations = durations.groupBy(*keys, "duration").agg(
        F.count("*").alias("durations")
    )
    return (
        top_k(queries, keys, ["query"], limit, "query_rank"),
        top_k(durations, keys, [F.desc("duration")], limit, "duration_rank"),
    )


def _pair_count() -> Column:
    return F.col("queries") * F.col("durations")


def pair_by_statement(
    queries: DataFrame, durations: DataFrame, limit: int
) -> DataFrame:
    """Return each host's longest-running statements, joining series on the item key parameter."""
    join_keys = ["host", "statement_id"]
    keyed_dfs = [
        df.withColumn("statement_id", parameter_text("item_key"))
        for df in (queries, durations)
    ]
    queries, durations = _top_k_candidates(*keyed_dfs, join_keys, limit)
    pairs = (
        queries.join(durations.hint("merge"), join_keys)
        .groupBy("host", "query", "duration")
        .agg(F.sum(_pair_count()).alias("cnt"))
    )
    ranked = top_k(pairs, ["host"], [F.desc("duration"), "query"], limit)
    return ranked.select("host", "pos", "query", "duration", "cnt")


def pair_with_every_duration(
    queries: DataFrame, durations: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each host's cross join of queries and durations.

    The cross join repeats all ``n`` queries for every duration, so row positions can be derived
    from the two ranks. Only the rows within ``limit`` are generated.
    """
    queries, durations = _top_k_candidates(queries, durations, ["host"], limit)
    query_count = F.col("n")
    positions = (
        queries.withColumn("n", F.max("query_rank").over(Window.partitionBy("host")))
        .withColumn(
            "pos", F.explode(F.sequence("query_rank", F.lit(limit), query_count))
        )
        .withColumn("duration_rank", F.ceil(F.col("pos") / query_count).cast("int"))
    )
    return positions.join(durations, ["host", "duration_rank"]).select(
        "host", "pos", "query", "duration", _pair_count().alias("cnt")
    )


def _read_latest(
    spark: SparkSession,
    source: str,
    item_filter: Column,
    series_key: Sequence[str],
    as_of: int | None,
    look_back: int,
    host: str | None,
) -> tuple[DataFrame, DataFrame]:
    history = read_table(spark, source, "item_history")
    catalog = Catalog.read(spark, source).on_host(host).where(item_filter)
    recent_history = filter_recent(history, resolve_as_of(history, as_of), look_back)
    return get_latest_values(
        catalog.describe(recent_history, "name", "item_key"), series_key
    )


def panel_by_application(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    limit: int = PANEL_SIZE,
    host: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build the longest-running statements panel for 5.2 catalogs, selecting items by application.

    ``literal`` cross joins each host's queries and durations, to compare with legacy dashboards.
    """
    item_filter = in_application(APPLICATION)
    latest = _read_latest(
        spark, source, item_filter, ["itemid"], as_of, look_back, host
    )
    return (pair_with_every_duration if literal else pair_by_statement)(*latest, limit)


def panel_by_tag(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    limit: int = PANEL_SIZE,
    host: str | None = None,
) -> DataFrame:
    """Build the longest-running statements panel for 5.4 catalogs, selecting items by tag.

    Items with the same host and name are treated as one series.
    """
    item_filter = has_tag(APPLICATION_TAG, APPLICATION)
    latest = _read_latest(
        spark, source, item_filter, ["host", "name"], as_of, look_back, host
    )
    return pair_by_statement(*latest, limit)


def panel_cross_paired(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    limit: int = PANEL_SIZE,
    host: str | None = None,
) -> DataFrame:
    """Cross join the tag panel's queries and durations, to compare with legacy dashboards."""
    item_filter = has_tag(APPLICATION_TAG, APPLICATION)
    latest = _read_latest(
        spark, source, item_filter, ["host", "name"], as_of, look_back, host
    )
    return pair_with_every_duration(*latest, limit)
