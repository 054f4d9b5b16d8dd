"""Hash-based sharding with a fixed number of virtual slots.

Each record is hashed to one of several thousand virtual slots, and a small versioned map assigns
slots to shards. Rebalancing updates only the map, so only records in reassigned slots change shard.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import storage
from fleetlens.llm.corpus import ROW_KEY, pack_rows, row_key, text_of, unpack_rows
from fleetlens.llm.offsets import with_offsets

_UNASSIGNED = -1
_MAP_SCHEMA = "version int, shards int, shard_of_slot array<int>, scattered array<long>"


def record_size() -> Column:
    """Return a text's size in bytes, including one byte for the record separator."""
    return F.octet_length(text_of()).cast("long") + 1


@dataclass(frozen=True)
class SlotMap:
    """One version of the mapping from virtual slots to shards.

    Identical texts share a slot, except for the hot keys in ``scattered``: digests whose duplicates
    alone would overfill a shard. These are salted with the id to spread them across all slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    def virtual_slot(self) -> Column:
        """Return a row's virtual slot. Requires the row key columns."""
        is_hot_key = F.col("digest").isin(self.scattered)
        slot_hash = F.when(is_hot_key, F.xxhash64(*ROW_KEY)).otherwise(F.col("digest"))
        return F.pmod(slot_hash, F.lit(len(self.shard_of_slot))).cast("int")

    def shard(self) -> Column:
        """Return a row's shard. Requires the ``virtual_slot`` column."""
        return F.from_json(F.lit(str(self.shard_of_slot)), "array<int>")[
            F.col("virtual_slot")
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Append this version to ``folder``. Existing versions are never overwritten."""
        df = spark.createDataFrame(pa.Table.from_pylist([asdict(self)]), _MAP_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(folder)


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version (the latest by default), or return ``None`` if it does not exist."""
    if not storage.exists(spark, folder):
        return None
    versions = spark.read.schema(_MAP_SCHEMA).parquet(folder)
    matching = (
        versions if version is None else versions.where(F.col("version") == version)
    )
    row = matching.orderBy(F.desc("version")).first()
    return SlotMap(**row.asDict()) if row else None


def _balance_slots(
    assignment: np.ndarray, slot_sizes: np.ndarray, shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots largest first, then greedily move slots to the least-loaded shard."""
    unassigned = (assignment == _UNASSIGNED) | (assignment >= shards)
    load = np.bincount(assignment[~unassigned], slot_sizes[~unassigned], shards)
    for slot in sorted(np.flatnonzero(unassigned), key=lambda slot: -slot_sizes[slot]):
        assignment[slot] = load.argmin() if slot_sizes[slot] else slot % shards
        load[assignment[slot]] += slot_sizes[slot]
    while np.ptp(load) > tolerance * load.mean():
        least_loaded = load.argmin()
        gain = slot_sizes * (load[assignment] - load[least_loaded] - slot_sizes)
        slot = gain.argmax()
        if gain[slot] <= 0:
            break
        load[assignment[slot]] -= slot_sizes[slot]
        load[least_loaded] += slot_sizes[slot]
        assignment[slot] = least_loaded
    return assignment


def rebalance(
    docs: DataFrame, current: SlotMap, shards: int, tolerance: float = 0.02
) -> SlotMap:
    """Return the next map version, balancing bytes across ``shards`` shards with few slot moves.

    Slots move until the largest and smallest shards differ by at most ``tolerance`` times the mean
    size, or no move improves the balance. Returns ``current`` if nothing changes. Collects one row
    per slot to the driver.
    """
    record_sizes = docs.select(*row_key(), record_size().alias("size"))
    slot_sizes = np.zeros(len(current.shard_of_slot))
    for slot, size in (
        record_sizes.groupBy(current.virtual_slot()).sum("size").collect()
    ):
        slot_sizes[slot] = size
    assignment = _balance_slots(
        np.array(current.shard_of_slot), slot_sizes, shards, tolerance
    )
    updated = replace(current, shards=shards, shard_of_slot=assignment.tolist())
    return (
        current if updated == current else replace(updated, version=current.version + 1)
    )


def create_initial_slot_map(docs: DataFrame, shards: int, slots: int = 8192) -> SlotMap:
    """Create version 1 of a slot map. There are always fewer than ``shards`` hot keys to salt."""
    if not 0 < shards <= slots:
        raise ValueError("There must be at least one shard, and a slot for each")
    record_sizes = docs.select(*row_key(), record_size().alias("size"))
    digest_sizes = record_sizes.groupBy("digest").agg(F.sum("size").alias("size"))
    oversized = digest_sizes.where(
        F.col("size") * shards > digest_sizes.agg(F.sum("size")).scalar()
    )
    hot_keys = sorted(row.digest for row in oversized.collect())
    return rebalance(docs, SlotMap(0, shards, [_UNASSIGNED] * slots, hot_keys), shards)


def create_or_update_slot_map(
    docs: DataFrame, folder: str, shards: int, slots: int = 8192
) -> SlotMap:
    """Rebalance the latest map in ``folder`` or create the initial one, saving any new version."""
    existing = load_slot_map(docs.sparkSession, folder)
    latest = (
        rebalance(docs, existing, shards)
        if existing
        else create_initial_slot_map(docs, shards, slots)
    )
    if latest != existing:
        latest.save(docs.sparkSession, folder)
    return latest


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, **projection: Column
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 per shard).

    Order within a shard is pseudorandom but deterministic. Null or empty text has size 1, and
    duplicate rows get adjacent positions. If ``projection`` columns are given, they replace the
    input columns before the shuffle, which avoids shuffling the text.
    """
    row = F.struct(*[value.alias(name) for name, value in projection.items()] or ["*"])
    packed = docs.select(row.alias("row"), *row_key(), record_size().alias("size"))
    with_slots = packed.withColumn("virtual_slot", slot_map.virtual_slot())
    numbered = with_offsets(
        with_slots.withColumn("shard", slot_map.shard()), "shard", F.lit(1)
    )
    result_cols = {name: F.col(name) for name in ("size", "virtual_slot", "shard")}
    return unpack_rows(numbered, **result_cols, position=F.col("offset"))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by virtual slot.

    Large shards are split across multiple tasks according to their size.
    """
    with_slots = pack_rows(docs, *row_key()).withColumn(
        "virtual_slot", slot_map.virtual_slot()
    )
    sharded = unpack_rows(
        with_slots, virtual_slot=F.col("virtual_slot"), shard=slot_map.shard()
    )
    rebalanced = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    rebalanced.write.partitionBy("shard").parquet(path)
