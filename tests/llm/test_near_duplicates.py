"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import queries
from fleetlens.llm.components import connected_components
from fleetlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from fleetlens.llm.probminhash import (
    ShingleBags,
    probability_jaccard,
    compute_signatures,
)
from tests.llm.texts import (
    replace_random_words,
    create_df,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    split_words,
)


def count_shingles(text, width=5):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def similarity(x, y):
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        Fraction(
            count * a * b,
            sum(n * max(c * b, d * a) for (c, d), n in count_pairs.items()),
        )
        for (a, b), count in count_pairs.items()
        if a and b
    )


def brute_force_clusters(rows):
    bags = [count_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingles in enumerate(bags):
        for shingle in shingles:
            inverted_index[shingle].append(row_index)
    labels = np.arange(len(rows))
    for a, b in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        overlap = sum(bags[a][shingle] for shingle in bags[a].keys() & bags[b].keys())
        if 2 * overlap > bags[a].total() and similarity(bags[a], bags[b]) >= Fraction(
            4, 5
        ):
            labels[labels == labels[b]] = labels[a]
    clusters = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        clusters[label].append(doc_id)
    return Counter(
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in clusters.values()
        for doc_id in ids
    )


def test_signature_match_rate_approximates_probability_jaccard():
    texts = ["a " * 30 + "b b c d e", "a " * 4 + "b " * 9 + "c f", "g h"]
    signatures = compute_signatures(ShingleBags(pa.array(texts), 1), 4000)
    expected = similarity(count_shingles(texts[0], 1), count_shingles(texts[1], 1))
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        float(expected), abs=0.03
    )
    assert not np.any(signatures[0] == signatures[2])
    shared_weights = np.array([30, 2, 1]) / 35, np.array([4, 9, 1]) / 15
    assert probability_jaccard(*shared_weights) == pytest.approx(float(expected))


def test_signature_is_independent_of_batch():
    texts = [random_text(seed, length) for seed, length in enumerate([0, 3, 40, 5000])]
    batch_signatures = compute_signatures(ShingleBags(pa.array(texts), 5), 240)
    for text, expected in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(ShingleBags(pa.array([text]), 5), 240)[0], expected
        )


def test_handles_large_clusters_chains_threshold_ties_and_edge_cases(spark):
    original = random_text("crowd", 150)
    passage = random_text("passage", 90)
    chain_words = split_words(random_text("path", 400))
    tie_words = split_words(random_text("tie", 104))
    texts = [
        *(replace_random_words(original, 1 + seed % 5, seed) for seed in range(80)),
        *(f"{random_text(seed, 8 + seed % 25)} {passage}" for seed in range(80)),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 8)),
        " ".join(tie_words),
        " ".join(tie_words[:84]),
        " ".join(tie_words[21:]),
        *[original] * 20,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = near_duplicate_classes(
        create_df(spark, rows), SimilarityConfig(tile_bytes=4000)
    ).collect()
    assert Counter(map(tuple, result)) == brute_force_clusters(rows)
    first_tie_id = texts.index(" ".join(tie_words))
    assert [row.doc_id for row in result if row.class_id == first_tie_id].count(
        first_tie_id + 1
    ) == 1


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (None, text),
        (5, replace_random_words(text, 1)),
        (7, text),
        (3, other_text),
        (3, other_text),
        (8, None),
        (9, ""),
    ]
    result = drop_near_duplicates(create_df(spark, rows)).collect()
    assert sorted(map(tuple, result)) == [
        (3, other_text),
        (5, replace_random_words(text, 1)),
        (8, None),
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(100)] + [(500, n) for n in range(501, 600)]
    random.Random(0).shuffle(edges)
    labels = dict(
        connected_components(create_df(spark, edges, "a long, b long")).collect()
    )
    assert labels == dict.fromkeys(range(101), labels[0]) | dict.fromkeys(
        range(500, 600), labels[500]
    )
    assert labels[0] <= 100 and labels[500] >= 500


def test_job_matches_brute_force(spark, corpus):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(corpus)]
    result = queries.near_duplicates(spark, corpus).collect()
    assert Counter(map(tuple, result)) == brute_force_clusters(rows)
