"""Operators on periods ``[start_clock, end_clock)``, where a null end means open-ended.

None of them joins periods pairwise with other periods or with points, so the cost per row stays
the same even for a key with very many periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY, floor_to_bucket
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import look_back, total

MAX_CLOCK = 2**63 - 1


def end_clock_or_max() -> Column:
    """Return ``end_clock``, or ``MAX_CLOCK`` if it is null."""
    return F.coalesce("end_clock", F.lit(MAX_CLOCK))


def flag_to_periods(
    rows: DataFrame,
    keys: Sequence[str],
    flag: str,
    tie_breakers: Sequence[str] = (),
    span: int = DAY,
) -> DataFrame:
    """Return one period per run of consecutive true ``flag`` values, ending at the next false row.

    Runs contained in one time slice are resolved within it. Only the transitions at slice
    boundaries, at most three per slice, are then merged per key.
    """

    def find_transitions(
        flagged: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy("clock", *tie_breakers)
        return (
            flagged.withColumn(
                "_repeats", F.lag(flag).over(window).eqNullSafe(F.col(flag))
            )
            .where(~F.col("_repeats"))
            .withColumns(
                {
                    "_turn": F.row_number().over(window),
                    "end_clock": F.lead("clock").over(window),
                }
            )
        )

    sliced = rows.select(
        *keys,
        "clock",
        *tie_breakers,
        flag,
        floor_to_bucket("clock", span).alias("_slice")
    )
    slice_transitions = find_transitions(sliced, [*keys, "_slice"])
    is_interior = (F.col("_turn") > 1) & F.col("end_clock").isNotNull()
    is_boundary = F.when(F.col(flag), ~is_interior).otherwise(F.col("_turn") <= 2)
    return (
        slice_transitions.where(is_interior)
        .unionByName(find_transitions(slice_transitions.where(is_boundary), keys))
        .where(flag)
        .select(*keys, F.col("clock").alias("start_clock"), "end_clock")
    )


def count_overlaps(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``overlaps``, the number of other periods with the same keys that overlap each period.

    A sweep line counts the periods that start before its end and subtracts those that have ended
    by its start. The periods must be distinct rows of positive length.
    """
    endpoints = F.array(
        F.struct(F.col("start_clock").alias("_at"), F.lit(True).alias("_opens")),
        F.struct(end_clock_or_max().alias("_at"), F.lit(False).alias("_opens")),
    )
    events = optimization_barrier(periods).select("*", F.inline(endpoints))
    is_start = F.col("_opens")
    order = ("_at", "_opens")
    running_counts = look_back(
        events.groupBy(*keys, *order).count(),
        keys,
        order,
        _started=total(F.when(is_start, F.col("count"))),
        _ended=total(F.when(~is_start, F.col("count"))),
    )
    signed_count = F.when(is_start, -F.col("_ended")).otherwise(F.col("_started"))
    return (
        lookup_join(events, running_counts.drop("count"), [*keys, *order])
        .groupBy(*periods.columns)
        .agg((F.sum(signed_count) - 1).alias("overlaps"))
    )


def covering_periods(
    points: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    label: str,
    clock_range: tuple[int, int],
) -> DataFrame:
    """Return the count of covering ``periods`` and their minimum ``label`` per key and ``clock``.

    Points that no period covers are omitted. ``clock_range`` must include all points. It is divided
    into dyadic cells of 1, 2, 4, ... seconds. Every period is the union of at most two cells per
    size, and every point lies in one cell per size, so the range join becomes an equi-join on cells.
    """
    min_clock, max_clock = clock_range
    cell_sizes = F.explode(
        F.lit([2**level for level in range((max_clock - min_clock + 1).bit_length())])
    )
    low = F.ceil(
        (F.greatest("start_clock", F.lit(min_clock)) - min_clock) / F.col("_size")
    )
    high = F.floor(
        (F.least(end_clock_or_max(), F.lit(max_clock + 1)) - min_clock) / F.col("_size")
    )
    # Keep a period's boundary cell unless it merges with its sibling into a larger cell.
    boundary_cells = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    period_cells = (
        periods.withColumn("_size", cell_sizes)
        .where(low < high)
        .withColumn("_cell", F.explode(boundary_cells))
        .groupBy(*keys, "_size", "_cell")
        .agg(F.count("*").alias("periods"), F.min(label).alias(label))
    )
    point_cells = (
        points.select(*keys, "clock")
        .distinct()
        .withColumn("_size", cell_sizes)
        .withColumn("_cell", F.floor((F.col("clock") - min_clock) / F.col("_size")))
    )
    return (
        lookup_join(point_cells, period_cells, [*keys, "_size", "_cell"])
        .groupBy(*keys, "clock")
        .agg(F.sum("periods").alias("periods"), F.min(label).alias(label))
    )
