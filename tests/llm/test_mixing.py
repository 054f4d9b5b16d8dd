"""Tests for block-level source mixing."""

from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import queries
from fleetlens.llm.mixing import Recipe, mix_sources, named_weights, permute
from tests.llm.texts import (
    create_df,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}
    targets = {}
    while True:
        remaining = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [
                name
                for name in allocations
                if allocations[name] > 2 * source_sizes[name]
            ]
        ):
            return targets | allocations
        for name in over_cap:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


def assert_meets_targets(usage_rows, input_rows):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in input_rows:
        source_sizes[source] += len(split_words(text))
    targets = compute_expected_targets(source_sizes)
    assert Counter(row[:3] for row in usage_rows) == Counter(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, source in input_rows
    )
    for row in usage_rows:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        assert row.taken >= row.size or row.target < row.source_size
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.501)


def make_numbered_document(doc_id, source, num_words):
    return doc_id, "\n".join(f"{source}:{doc_id}:{n}" for n in range(num_words)), source


def test_permute_is_bijective_for_any_size(spark):
    indexes = spark.sql(
        "SELECT size, explode(sequence(0L, size - 1)) n FROM VALUES 1L, 2L, 97L t(size)"
    )
    permuted_cols = [
        permute(F.col("n"), F.col("size"), F.lit(key)).alias(key) for key in "ab"
    ]
    actual = indexes.select("size", "n", *permuted_cols).collect()
    assert sorted((row.size, row.a) for row in actual) == sorted(
        row[:2] for row in actual
    )
    assert sum(row.a in (row.n, row.b) for row in actual) < 12


def test_job_meets_redistributed_targets(spark, corpus):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in read_parquet_rows(corpus)
    ]
    assert_meets_targets(queries.source_mix(spark, corpus).collect(), rows)


def test_edge_case_results_are_independent_of_partitioning(spark):
    sources = [None, "", "Z", "a", "￿", "\U0001f600"]
    rows = [(n, random_text(n, 300), sources[n % 6]) for n in range(90)]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(99, "", "blank")]
    first, second = (
        mix_sources(
            create_df(spark, rows[::step], SCHEMA, num_partitions), queries.TRAINING_MIX
        )
        .usage()
        .collect()
        for step, num_partitions in ((1, 1), (-1, 4))
    )
    assert_meets_targets(first, rows)
    assert Counter(first) == Counter(second)


def test_blocks_and_documents_contain_same_tokens(spark):
    rows = [make_numbered_document(n, "abc"[n % 3], 1 + n % 50) for n in range(600)]
    recipe = Recipe(
        named_weights({"a": 3, "b": 1}), 0.6, 2, block_words=8, shard_blocks=20
    )
    mixture = mix_sources(create_df(spark, rows + rows[:3], SCHEMA), recipe)
    blocks = mixture.blocks().collect()
    documents = mixture.documents().collect()
    assert sorted(row[:2] for row in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(row.tokens) != 8 for row in blocks) <= 3
    assert all(token[0] == row.source != "c" for row in blocks for token in row.tokens)
    token_counts = Counter(token for row in blocks for token in row.tokens)
    assert token_counts == Counter(
        word for row in documents for word in split_words(row.text)
    )
    first_epoch_docs = [
        (row.doc_id, row.text, "a")
        for row in documents
        if (row.source, row.epoch) == ("a", 0)
    ]
    assert sorted(first_epoch_docs) == sorted(
        row for row in rows + rows[:3] if row[2] == "a"
    )
    source_a_blocks_per_shard = Counter(
        row.shard
        for row in blocks
        if row.source == "a" and row.shard < len(blocks) // 20
    )
    assert mean(source_a_blocks_per_shard.values()) == pytest.approx(
        20 * 0.75, rel=0.02
    )
    assert variance(source_a_blocks_per_shard.values()) == pytest.approx(
        20 * 0.75 * 0.25, rel=0.5
    )
