"""Serialization of a snapshot's rows to and from a single JSON array.

Each group is one host at one timestamp. Its size is bounded by that server's connection or
statement limit rather than by the table size, and it has to fit in one sample anyway.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlens.functions.columns import ColumnOrName
from fleetlens.functions.documents import to_json
from fleetlens.sources.schemas import SNAPSHOT_KEY


def json_array(
    fields: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    condition: Column,
    ascii_only: bool = False,
) -> Column:
    """Aggregate the distinct rows matching ``condition`` into a JSON array, or ``[]`` if none do.

    ``order`` must uniquely identify each distinct row. Duplicates are removed before the shuffle.
    """
    entry = F.struct(*order, F.struct(*fields).alias("entry"))
    return to_json(
        F.sort_array(F.collect_set(F.when(condition, entry)))["entry"], ascii_only
    )


def entry_schema(rows: DataFrame) -> StructType:
    """Return the schema of a report's objects: all columns except the snapshot key and ``pos``."""
    return rows.drop(*SNAPSHOT_KEY, "pos").schema


def pack_json(
    rows: DataFrame, order: Sequence[str] = ("pos",), snapshots: DataFrame | None = None
) -> DataFrame:
    """Return one row per snapshot, with its input rows as a JSON array in ``value_text``.

    Every ``(host, clock)`` of ``snapshots`` gets a row, with ``[]`` if it has no objects. Rows that
    were ranked within their snapshot are packed without another shuffle.
    """
    entry = F.struct(*order, F.struct(*entry_schema(rows).names).alias("entry"))
    entries_json = to_json(F.sort_array(F.collect_list(entry))["entry"])
    packed = rows.groupBy(*SNAPSHOT_KEY).agg(entries_json.alias("value_text"))
    if snapshots is None:
        return packed
    return (
        snapshots.select(*SNAPSHOT_KEY)
        .distinct()
        .join(packed.hint("merge"), list(SNAPSHOT_KEY), "left")
        .fillna({"value_text": "[]"})
    )


def unpack_json(
    samples: DataFrame, schema: StructType, keep_empty: bool = False
) -> DataFrame:
    """Explode the output of :func:`pack_json` into one row per object.

    Each row includes its 1-based ``pos`` and the array length as ``entries``. With ``keep_empty``,
    an empty array produces one row of null fields.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    parsed = samples.select(
        *SNAPSHOT_KEY, F.from_json("value_text", ArrayType(schema)).alias("_all")
    )
    with_counts = parsed.withColumn("entries", F.size("_all").cast("long"))
    return with_counts.select(
        *SNAPSHOT_KEY, "entries", explode("_all").alias("_place", "_entry")
    ).select(*SNAPSHOT_KEY, (F.col("_place") + 1).alias("pos"), "entries", "_entry.*")
