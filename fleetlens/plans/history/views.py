"""User-facing views of the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import HOUR, WEEK
from fleetlens.functions.numbers import parse_number
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row, latest_row
from fleetlens.operators.timeframes import bounds, filter_time_range
from fleetlens.plans.catalog.items import Catalog, has_tag
from fleetlens.plans.catalog.templates import (
    get_latest_definitions,
    extract_value_mappings,
)
from fleetlens.sources.landed import read_table
from fleetlens.sources.templates import parse_exports


def map_values(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add ``label`` by looking up each row's ``value_num`` in its ``value_map``; null if unmapped.

    Uses the latest definition of each map. If it maps a number more than once, the first applies.
    """
    join_key = ["value_map", "value_num"]
    latest_mappings = get_latest_definitions(mappings, "value_map")
    numeric_mappings = latest_mappings.withColumn("value_num", parse_number("value"))
    labels = first_row(
        numeric_mappings.dropna(subset=join_key), join_key, ["place"]
    ).select(*join_key, "label")
    return lookup_join(df, labels, join_key, "left")


def get_latest_numeric_values(
    history: DataFrame, catalog: Catalog, mappings: DataFrame
) -> DataFrame:
    """Return each item's latest numeric value with its label."""
    latest = latest_row(history.where(F.col("value_num").isNotNull()), ["itemid"])
    labelled = map_values(catalog.describe(latest, "item_key", "value_map"), mappings)
    return labelled.select("itemid", "host", "item_key", "clock", "value_num", "label")


def select_history(
    history: DataFrame, catalog: Catalog, start: int, end: int
) -> DataFrame:
    """Return the catalog's numeric history from ``start`` to ``end``, with host and item names."""
    numeric_history = filter_time_range(history, start, end).where(
        F.col("value_num").isNotNull()
    )
    return catalog.describe(numeric_history, "name").select(
        "seq", "host", F.col("name").alias("item_name"), "itemid", "clock", "value_num"
    )


def latest_mapped_values(spark: SparkSession, source: str) -> DataFrame:
    """Build the latest-data view: each item's latest numeric value and its value map label."""
    mappings = extract_value_mappings(
        parse_exports(read_table(spark, source, "template_exports"))
    )
    history = read_table(spark, source, "item_history")
    return get_latest_numeric_values(history, Catalog.read(spark, source), mappings)


def history_range(
    spark: SparkSession,
    source: str,
    start: int | None = None,
    end: int | None = None,
    host: str | None = None,
    item_name: str | None = None,
    tag: str | None = "Application",
    tag_value: str = "Database",
) -> DataFrame:
    """Select the numeric history of matching items over a dashboard's time range.

    By default the range runs from a week to an hour before the latest stored sample.
    """
    history = read_table(spark, source, "item_history")
    if start is None or end is None:
        _, max_clock = bounds(history)
        start = max_clock - WEEK if start is None else start
        end = max_clock - HOUR if end is None else end
    catalog = Catalog.read(spark, source).on_host(host)
    if item_name:
        catalog = catalog.where(F.col("name") == item_name)
    if tag:
        catalog = catalog.where(has_tag(tag, tag_value))
    return select_history(history, catalog, start, end)
