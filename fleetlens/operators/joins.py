"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.fences import with_computed_once

# The Bloom filter has one 64-bit word for this many expected keys, capped at 8 MB.
_KEYS_PER_WORD = 2
_MAX_WORDS = 2**20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, using null-safe key equality.

    Catalogs grow with the fleet, so there is no broadcast hint: Spark broadcasts ``lookup`` only
    while it is under the broadcast threshold. Above that, adaptive query execution splits skewed
    partitions, but only if no aggregate before or after the join shares the join's partitioning.
    Joining on a struct of the key columns prevents such sharing.

    Telemetry compresses so well that Spark can mistake ``rows`` for the small side. An inner join
    is therefore run as a left join, whose left side is never broadcast, and filtered afterwards.
    """
    join_key = F.struct(*on)
    rows = rows.withColumn("_key", join_key)
    lookup = lookup.withColumn("_key", join_key).drop(*on)
    if how != "inner":
        return rows.join(lookup, "_key", how).drop("_key")
    joined = rows.join(lookup.withColumn("_mark", F.lit(True)), "_key", "left")
    matched = with_computed_once(joined, _found=F.col("_mark")).where("_found")
    return matched.drop("_key", "_mark", "_found")


def bloom_prefilter(
    rows: DataFrame, other: DataFrame, on: Sequence[str], expected_keys: int
) -> DataFrame:
    """Drop most ``rows`` whose key is not in ``other``, without shuffling them.

    Use this before a selective join; matching rows are never dropped. The keys of ``other`` are
    added to a bounded Bloom filter sized for a few times ``expected_keys``. Extra keys only raise
    the false positive rate. The key columns must have the same types on both sides.
    """
    num_words = min(1 + expected_keys // _KEYS_PER_WORD, _MAX_WORDS)
    key_hash = F.xxhash64(*on)

    def bit_mask(offset: int) -> Column:
        bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words)).cast("int")
    key_mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    bloom_filter = (
        other.select(word_index.alias("word"), key_mask.alias("bits"))
        .union(
            rows.sparkSession.range(num_words, numPartitions=1).select("id", F.lit(0))
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"])
    )
    return rows.where(
        key_mask.bitwiseAND(F.bitwise_not(F.get(bloom_filter.scalar(), word_index)))
        == 0
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
