"""Row numbering, top-k and percent of total within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import ColumnOrName
from fleetlens.functions.numbers import percent
from fleetlens.operators.fences import optimization_barrier


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "pos",
) -> DataFrame:
    """Number the rows of each group from 1. Intended for small groups such as one snapshot."""
    return rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    name: str = "pos",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies the limit in every input partition before the shuffle, so a skewed group shuffles
    only ``k`` rows per partition.
    """
    return with_row_number(rows, keys, order, name).where(F.col(name) <= k)


def first_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, keys, order, 1, "_rank").drop("_rank")


def latest_row(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row of each group by ``clock``, breaking ties by ``seq`` if present."""
    order = [F.desc(name) for name in ("clock", "seq") if name in rows.columns]
    return first_row(rows, keys, order)


def top_k_with_share(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    value: str,
) -> DataFrame:
    """Apply :func:`top_k` and add ``share``, each ``value`` as a percentage of the full group total.

    Both the rows and the totals are reduced map-side, then joined without an additional shuffle.
    """
    rows = optimization_barrier(rows, but=keys).select(*rows.columns)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    top_rows = top_k(rows, keys, order, k).join(totals.hint("merge"), list(keys))
    return top_rows.withColumn("share", percent(value, "_total")).drop("_total")
