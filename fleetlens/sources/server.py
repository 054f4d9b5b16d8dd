"""Read the monitoring server's database and convert it to the landed table schemas.

The server stores numeric and text values in separate history tables, and item tags (version 5.4)
or applications (version 5.2) in link tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import HOUR
from fleetlens.operators.joins import union_all

_MILLISECOND_BITS = 42


def build_clock_predicates(start: int, end: int, partition_seconds: int) -> list[str]:
    """Build non-overlapping SQL predicates on ``clock`` covering ``start`` to ``end`` inclusive."""
    return [
        f"clock >= {lower_bound} AND clock < {min(lower_bound + partition_seconds, end + 1)}"
        for lower_bound in range(start, end + 1, partition_seconds)
    ]


def read_server_history(
    spark: SparkSession,
    url: str,
    table: str,
    start: int,
    end: int,
    properties: Mapping[str, str] | None = None,
    partition_seconds: int = HOUR,
    max_connections: int = 16,
) -> DataFrame:
    """Read a time range of a history table over JDBC.

    Runs one query per time partition, with at most ``max_connections`` running concurrently.
    """
    predicates = build_clock_predicates(start, end, partition_seconds)
    options = {"fetchsize": "10000", **(properties or {})}
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=options
    ).coalesce(max_connections)


def to_item_history(
    numeric_tables: Sequence[DataFrame], text_tables: Sequence[DataFrame], extract: int
) -> DataFrame:
    """Union tables of ``itemid``, ``clock``, ``ns`` and ``value`` into ``item_history``.

    The server does not record arrival times, so each extraction has an increasing ``extract``
    number. ``seq`` orders by that number and then by sample time in milliseconds, so a
    late-arriving row sorts after every bookmark saved by earlier extractions.
    """
    clock = F.col("clock").cast("long")
    value = F.col("value")
    null_value = F.lit(None)
    epoch_millis = clock * 1000 + F.floor(F.col("ns") / 1_000_000)

    def to_history_schema(
        df: DataFrame, value_num: Column, value_text: Column
    ) -> DataFrame:
        return df.select(
            (epoch_millis + (extract << _MILLISECOND_BITS)).alias("seq"),
            "itemid",
            clock.alias("clock"),
            value_num.cast("double").alias("value_num"),
            value_text.cast("string").alias("value_text"),
        )

    numeric_dfs = [to_history_schema(df, value, null_value) for df in numeric_tables]
    return union_all(
        [
            *numeric_dfs,
            *[to_history_schema(df, null_value, value) for df in text_tables],
        ]
    )


def with_tags(items_df: DataFrame, item_tags_df: DataFrame) -> DataFrame:
    """Add ``tags`` to items from a table of ``itemid``, ``tag`` and ``value``."""
    tags = F.sort_array(F.collect_set(F.struct("tag", "value"))).alias("tags")
    return items_df.join(item_tags_df.groupBy("itemid").agg(tags), "itemid", "left")


def with_applications(
    items_df: DataFrame, applications_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Add an ``applications`` array of the application names linked to each item."""
    application_names = F.sort_array(F.collect_set("name")).alias("applications")
    item_applications_df = links_df.join(
        applications_df.select("applicationid", "name"), "applicationid"
    )
    return items_df.join(
        item_applications_df.groupBy("itemid").agg(application_names), "itemid", "left"
    )
