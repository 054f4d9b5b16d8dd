"""Time range filters. The bounds are literals, so they are pushed down to the file scan."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clocks import day_of


def bounds(df: DataFrame, column: str = "clock") -> tuple[int, int]:
    """Return the minimum and maximum of a column, or ``(0, 0)`` if there are no rows."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return (0, 0) if min_value is None else (min_value, max_value)


def resolve_as_of(df: DataFrame, as_of: int | None) -> int:
    """Return the report timestamp: ``as_of`` if given, otherwise the latest clock in the data."""
    return bounds(df)[1] if as_of is None else as_of


def filter_time_range(
    df: DataFrame, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Filter to ``start <= clock <= end``, pruning ``day`` partitions if the column exists."""
    for bound, compare in ((start, operator.ge), (end, operator.le)):
        if bound is not None:
            df = df.where(compare(F.col("clock"), bound))
            if "day" in df.columns:
                df = df.where(compare(F.col("day"), day_of(F.lit(bound))))
    return df


def filter_recent(df: DataFrame, as_of: int, seconds: int) -> DataFrame:
    """Filter to ``as_of - seconds < clock <= as_of``."""
    return filter_time_range(df, as_of - seconds + 1, as_of)
