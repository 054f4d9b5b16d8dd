"""Test sharding by virtual slots."""

from collections import Counter
from zlib import crc32

from fleetlens.llm import queries
from fleetlens.llm.sharding import (
    assign_shards,
    create_initial_slot_map,
    load_slot_map,
    create_or_update_slot_map,
    write_shards,
)
from tests.llm.texts import create_df, edge_case_rows, random_text, read_parquet_rows


def shard_skew(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return (
        (max(shard_sizes.values()) - min(shard_sizes.values()))
        * len(shard_sizes)
        / shard_sizes.total()
    )


def assert_contiguous_positions(positions):
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_job_balances_bytes_and_colocates_duplicates(spark, corpus):
    texts = {row["doc_id"]: row["text"].encode() for row in read_parquet_rows(corpus)}
    result = queries.slot_shards(spark, corpus).collect()
    assert sorted(row[:3] for row in result) == [
        (doc_id, len(text) + 1, crc32(text)) for doc_id, text in sorted(texts.items())
    ]
    assert {row.shard for row in result} == set(range(16))
    assert shard_skew(result) < 0.02
    assert len({(texts[row.doc_id], row.shard) for row in result}) == len(
        set(texts.values())
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in result])


def test_rebalancing_limits_data_movement_and_retains_old_versions(spark, output):
    docs_df = create_df(spark, [(n, random_text(n, 5 + n % 40)) for n in range(2000)])
    initial_map = create_or_update_slot_map(docs_df, output, shards=4)
    assert create_or_update_slot_map(docs_df, output, shards=4) == initial_map
    scaled_out_map = create_or_update_slot_map(docs_df, output, 5)
    scaled_in_map = create_or_update_slot_map(docs_df, output, 3)
    assert [load_slot_map(spark, output, version) for version in (1, 2, None)] == [
        initial_map,
        scaled_out_map,
        scaled_in_map,
    ]
    initial_rows, scaled_out_rows, scaled_in_rows = (
        sorted(assign_shards(docs_df, slot_map).collect())
        for slot_map in (initial_map, scaled_out_map, scaled_in_map)
    )
    moved_rows = [
        new for old, new in zip(initial_rows, scaled_out_rows) if old.shard != new.shard
    ]
    assert sum(row.size for row in moved_rows) < 0.22 * sum(
        row.size for row in scaled_out_rows
    )
    assert max(shard_skew(scaled_out_rows), shard_skew(scaled_in_rows)) <= 0.02
    assert {row.shard for row in scaled_in_rows} == {0, 1, 2}


def test_hot_key_duplicates_are_spread_across_shards(spark):
    docs_df = create_df(
        spark, [(n, random_text(0 if n % 3 == 0 else n, 30)) for n in range(1500)]
    )
    slot_map = create_initial_slot_map(docs_df, shards=8)
    assert len(slot_map.scattered) == 1
    assert shard_skew(assign_shards(docs_df, slot_map).collect()) < 0.02


def test_edge_case_rows_are_written_to_assigned_shards(spark, output):
    docs_df = create_df(spark, edge_case_rows())
    slot_map = create_initial_slot_map(docs_df, shards=4)
    assigned_rows = assign_shards(docs_df, slot_map).collect()
    assert Counter(row[:2] for row in assigned_rows) == Counter(edge_case_rows())
    assert all(row.size == 1 for row in assigned_rows if not row.text)
    assert_contiguous_positions([(row.shard, row.position) for row in assigned_rows])
    write_shards(docs_df, slot_map, output)
    written_rows = (
        spark.read.parquet(output).select("doc_id", "text", "shard").collect()
    )
    assert Counter(map(tuple, written_rows)) == Counter(
        (*row[:2], row.shard) for row in assigned_rows
    )
