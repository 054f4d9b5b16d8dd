"""Optimization barriers that stop Catalyst from duplicating expensive work.

Catalyst inlines a column's expression into every filter that references it, and optimizes a shared
input separately for each consumer. That suits cheap expressions, but it would parse a document or
shuffle a table once per use. Catalyst does not optimize through generators, so these helpers pass
values through a single-row generator. Whole-stage code generation is preserved.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced."""
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def optimization_barrier(rows: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate and projection pushdown.

    All consumers then reuse one shuffle, which Spark computes once. Select and filter beforehand.
    The columns in ``but`` bypass the barrier, so they keep their partitioning and watermark.
    """
    barrier_columns = ", ".join(f"`{name}`" for name in rows.columns if name not in but)
    return rows.select(*but, F.expr(f"inline(array(struct({barrier_columns})))"))
