"""Tests for weighted MinHash fingerprints."""

from collections import Counter
from itertools import pairwise
from math import exp, floor, log
from statistics import mean

import pytest
from xxhash import xxh64_intdigest

from fleetlens.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_versions,
    fingerprint_similarity,
)
from tests.llm.texts import (
    replace_random_words,
    create_df,
    edge_case_rows,
    random_text,
    split_words,
)


def signature_similarity(left, right):
    return mean(left[i : i + 8] == right[i : i + 8] for i in range(0, len(left), 8))


@pytest.mark.parametrize(
    "weights", [[(9, 2), (1, 6), (3, 3), (0, 2)], [(1, 1), (1, 0)], [(40, 10)]]
)
def test_collision_rate_approximates_weighted_jaccard_similarity(spark, weights):
    rows = [
        (
            2 * pair + side,
            "".join(
                f"t{pair}x{n} " * weight_pair[side]
                for n, weight_pair in enumerate(weights * 9)
            ),
        )
        for pair in range(100)
        for side in (0, 1)
    ]
    signatures = dict(fingerprint_documents(create_df(spark, rows)).collect())
    collision_rate = mean(
        signature_similarity(signatures[2 * pair], signatures[2 * pair + 1])
        for pair in range(100)
    )
    assert collision_rate == pytest.approx(
        sum(map(min, weights)) / sum(map(max, weights)), abs=0.02
    )


def reference_icws_sample(word, weight, sample_index):
    """Compute a word's ICWS value using Ioffe's formulas and Spark's xxhash64 (seed 42)."""
    term_hash = xxh64_intdigest(word.encode(), 42)
    bits = xxh64_intdigest((term_hash ^ sample_index).to_bytes(8, "little"), 42)
    u1, u2, u3, u4 = (
        ((bits >> shift) % 2**16 + 0.5) / 2**16 for shift in (0, 16, 32, 48)
    )
    r, c = -log(u1 * u2), -log(u3 * u4)
    b = -log(u2) / r
    return c * exp(-r * (floor(log(weight) / r + b) - b + 1))


def test_selects_minimum_icws_value_when_all_values_are_large(spark):
    texts = [""]
    for weight in (1, 2, 9, 50):
        icws_values = {
            f"w{n}": reference_icws_sample(f"w{n}", weight, 0) for n in range(600)
        }
        high_icws_words = [
            word for word in icws_values if icws_values[word] * weight > 2
        ]
        texts += [
            " ".join(high_icws_words * weight),
            f"{min(high_icws_words, key=icws_values.get)} " * weight,
        ]
    actual = fingerprint_documents(
        create_df(spark, enumerate(texts)), samples=1
    ).collect()
    empty_signature, *signatures = (row.fingerprint for row in sorted(actual))
    assert signatures[::2] == signatures[1::2]
    assert empty_signature not in signatures


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    actual = fingerprint_documents(create_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in set(rows)
    )
    assert len({row.fingerprint for row in actual}) == len(
        {tuple(split_words(text)) for _, text in rows}
    )


def test_version_and_document_fingerprints_match_regardless_of_key_names(spark):
    texts = [
        None,
        "",
        random_text(1, 80),
        replace_random_words(random_text(1, 80), 8),
        random_text(2, 80),
    ]
    signatures = dict(
        fingerprint_documents(create_df(spark, enumerate(texts))).collect()
    )
    rows = [(n, None, *text_pair) for n, text_pair in enumerate(pairwise(texts))]
    versions_df = create_df(
        spark, rows * 2, "term long, version long, text string, revised string"
    )
    result_df = fingerprint_versions(
        versions_df, ["term", "version"], {"old": "text", "new": "revised"}
    )
    similarity_df = result_df.withColumn(
        "alike", fingerprint_similarity(result_df.old, result_df.new)
    )
    assert sorted(map(tuple, similarity_df.collect())) == [
        (
            n,
            None,
            signatures[n],
            signatures[n + 1],
            signature_similarity(signatures[n], signatures[n + 1]),
        )
        for n in range(4)
    ]
