"""General-purpose column helpers."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def null_if_empty(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(to_column(col) != "", to_column(col))


def literal_map(mapping: Mapping) -> Column:
    """Build a literal map column from a small configuration mapping."""
    return F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once and bind the result for reuse in ``body``."""
    return F.transform(F.array(value), body)[0]
