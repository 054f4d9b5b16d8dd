"""Distributed prefix sums for per-group row offsets, without moving a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.corpus import ROW_KEY

_LEVEL_BITS = 8


def _exclusive_prefix_sum(
    length: Column, partition_cols: Sequence[str], *order_cols: Column | str
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(length).over(running_window) - length


def with_offsets(
    df: DataFrame, group_col: str, length: Column, seed: int = 0
) -> DataFrame:
    """Add ``offset``, the sum of ``length`` over the preceding rows in the same group.

    ``group_col`` must be non-null. Rows are ordered by a seeded hash of their row key. The hash's
    leading bits partition each group into 256 zones of 256 cells each. Prefix sums are computed
    within each cell, then shifted by the totals of the preceding cells and zones.
    """
    sort_hash = F.xxhash64(*ROW_KEY, F.lit(seed))
    total = F.col("total")
    zone_keys = [group_col, "zone"]
    cell_keys = [group_col, "zone", "cell"]
    bucketed_df = df.withColumns(
        {
            "zone": F.shiftright(sort_hash, 64 - _LEVEL_BITS),
            "cell": F.shiftright(sort_hash, 64 - 2 * _LEVEL_BITS),
        }
    )
    cell_totals_df = bucketed_df.groupBy(*cell_keys).agg(F.sum(length).alias("total"))
    zone_totals_df = cell_totals_df.groupBy(*zone_keys).agg(F.sum(total).alias("total"))
    zone_starts_df = zone_totals_df.select(
        *zone_keys, _exclusive_prefix_sum(total, [group_col], "zone").alias("start")
    )
    cell_start = F.col("start") + _exclusive_prefix_sum(total, zone_keys, "cell")
    cell_starts_df = cell_totals_df.join(zone_starts_df, zone_keys).select(
        *cell_keys, cell_start.alias("start")
    )
    offset = F.col("start") + _exclusive_prefix_sum(
        length, cell_keys, sort_hash, *ROW_KEY
    )
    return bucketed_df.join(cell_starts_df, cell_keys).select(
        *df.columns, offset.alias("offset")
    )
