"""Storage of collected samples by item ID, the lookup key that panels use.

Samples are written to ``OUTPUT/item_history`` and their generated items to ``OUTPUT/metric_items``.
A panel whose source is ``LANDED,OUTPUT`` reads them together with the server's data.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clocks import day_of
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row
from fleetlens.plans.catalog.hosts import host_names
from fleetlens.plans.catalog.items import APPLICATION_TAG, Catalog
from fleetlens.session import cached, run_together
from fleetlens.sinks.appending import append_new
from fleetlens.sinks.history import SAMPLE_KEY
from fleetlens.sources.schemas import SERIES_KEY, VALUE_COLUMNS

# Sequence number that orders collected samples after all rows stored by the server.
COLLECTED_SEQ = 2**62


def add_missing_items(
    samples: DataFrame, catalog: Catalog, application: str, output: str
) -> Catalog:
    """Create an item in ``application`` for each series of a registered host that has none.

    Returns the extended catalog. A new item's ID is a negative hash of its series key, so it is
    deterministic across runs and never collides with a server-assigned ID.
    """
    value_type = F.min(
        F.when(F.col("value_num").isNotNull(), "FLOAT").otherwise("TEXT")
    )
    series = samples.groupBy(*SERIES_KEY).agg(value_type.alias("value_type"))
    missing_series = lookup_join(series, catalog.by_series(), SERIES_KEY, "left_anti")
    tag = F.struct(
        F.lit(APPLICATION_TAG).alias("tag"), F.lit(application).alias("value")
    )
    hosts = first_row(host_names(catalog.hosts), ["host"], ["hostid"])
    new_items = lookup_join(missing_series, hosts, ["host"]).select(
        F.xxhash64(*SERIES_KEY).bitwiseOR(-(2**63)).alias("itemid"),
        "hostid",
        F.col("item_key").alias("name"),
        "item_key",
        "value_type",
        F.lit(False).alias("keep_trends"),
        F.array(tag).alias("tags"),
        F.array(F.lit(application)).alias("applications"),
    )
    stored_items = append_new(new_items, f"{output}/metric_items", ["itemid"])
    return Catalog(
        catalog.items.unionByName(stored_items, allowMissingColumns=True), catalog.hosts
    )


def append_item_history(
    samples: DataFrame, catalog: Catalog, output: str
) -> int | None:
    """Append new samples to ``item_history``, or to ``unfiled_samples`` if they match no item.

    Returns the latest clock among the matched samples, or ``None`` if there are none.
    """
    # A hash join streams the samples; a sort-merge join would sort every sample of a long series.
    items = catalog.by_series().hint("shuffle_hash")
    joined_df = lookup_join(
        samples.withColumn("day", day_of()), items, SERIES_KEY, "left"
    )
    with cached(joined_df):
        seq = F.lit(COLLECTED_SEQ).alias("seq")
        matched_df = joined_df.dropna(subset="itemid").select(
            seq, "itemid", "clock", *VALUE_COLUMNS, "day"
        )
        unmatched_df = joined_df.where(F.col("itemid").isNull()).drop("itemid")
        # This action also populates the cache, so the two writers do not both compute the join.
        latest_clock = matched_df.agg(F.max("clock")).first()[0]
        run_together(
            samples.sparkSession,
            partial(
                append_new,
                matched_df,
                f"{output}/item_history",
                ["itemid", "clock"],
                ["day"],
            ),
            partial(
                append_new,
                unmatched_df,
                f"{output}/unfiled_samples",
                SAMPLE_KEY,
                ["day"],
            ),
        )
    return latest_clock
