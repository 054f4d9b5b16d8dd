"""Parallel prefix scans over series of any length.

A window partitioned by series sends a whole series to one task. These scans instead split each
series into slices of its ordering column, one day by default, and run in three steps:

1. reduce every slice to one summary row, with map-side aggregation;
2. scan the summaries of each series, seeding every slice with the result of all preceding slices;
3. scan every slice independently, starting from its seed.

The result is identical to that of a plain window. A series with one row per clock has at most
86,400 rows per window partition in step 3, and one row per day in step 2.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY, floor_to_bucket
from fleetlens.functions.columns import ColumnOrName, to_column
from fleetlens.operators.fences import optimization_barrier


class ScanAggregate(NamedTuple):
    """An aggregate computed by a scan. Nulls are ignored; the result is null if no values remain."""

    value: Column
    combine: Callable[[str], Column]


def _last_non_null(name: str) -> Column:
    return F.last(name, ignorenulls=True)


def nearest(value: ColumnOrName) -> ScanAggregate:
    """Return a scan aggregate for the nearest non-null value."""
    return ScanAggregate(to_column(value), _last_non_null)


def greatest(value: ColumnOrName) -> ScanAggregate:
    """Return a scan aggregate for the running maximum."""
    return ScanAggregate(to_column(value), F.max)


def total(value: ColumnOrName) -> ScanAggregate:
    """Return a scan aggregate for the running sum."""
    return ScanAggregate(to_column(value), F.sum)


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("clock",),
    span: int = DAY,
    **measures: ScanAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over all preceding rows of the same series.

    The first column of ``order`` must be an integer; it is bucketed into slices of width ``span``.
    """
    return _prefix_scan(rows, keys, order, span, measures, ascending=True)


def look_ahead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("clock",),
    span: int = DAY,
    **measures: ScanAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated over all following rows of the same series."""
    return _prefix_scan(rows, keys, order, span, measures, ascending=False)


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: int,
    measures: dict[str, ScanAggregate],
    ascending: bool,
) -> DataFrame:
    direction, last_by = (F.asc, F.max_by) if ascending else (F.desc, F.min_by)
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])

    def summarize_slice(name: str, measure: ScanAggregate) -> Column:
        if measure.combine is _last_non_null:
            return last_by(name, F.when(F.col(name).isNotNull(), sort_key))
        return measure.combine(name)

    def build_scan_columns(
        partition_keys: Sequence[str], ordering: Sequence[Column]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*ordering)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: measure.combine(name).over(preceding)
            for name, measure in measures.items()
        }

    inputs = {name: measure.value for name, measure in measures.items()}
    sliced = optimization_barrier(rows).withColumns(
        {**inputs, "_slice": floor_to_bucket(order[0], span)}
    )
    seeds = (
        sliced.groupBy(*keys, "_slice")
        .agg(
            *[
                summarize_slice(name, measure).alias(name)
                for name, measure in measures.items()
            ]
        )
        .withColumns(
            {**build_scan_columns(keys, [direction("_slice")]), "_seed": F.lit(True)}
        )
    )
    return (
        sliced.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            build_scan_columns(
                [*keys, "_slice"], [F.desc("_seed"), *map(direction, order)]
            )
        )
        .where(F.col("_seed").isNull())
        .drop("_slice", "_seed")
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame | Column,
    keys: Sequence[str],
    on: str = "clock",
    span: int = DAY,
) -> DataFrame:
    """Join each left row to the latest right row at or before it, with nulls if there is none.

    ``right`` must have at most one row per key and value of ``on``.

    If one table holds both sides, splitting it would scan it twice. Instead, pass it as ``left``,
    and pass as ``right`` a struct of the right-side values that is null for left-side rows.
    """
    if isinstance(right, Column):
        combined = left.withColumns(
            {"_side": right.isNull().cast("int"), "_match": right}
        )
    else:
        value_columns = [name for name in right.columns if name not in (*keys, on)]
        right_rows = right.select(
            *keys, on, F.lit(0).alias("_side"), F.struct(*value_columns).alias("_match")
        )
        combined = left.withColumn("_side", F.lit(1)).unionByName(
            right_rows, allowMissingColumns=True
        )
    return (
        look_back(combined, keys, (on, "_side"), span, _match=nearest("_match"))
        .where(F.col("_side") == 1)
        .select(*left.columns, "_match.*")
    )
