"""Tests for quality filtering by compression ratio."""

import base64
import random
from collections import Counter

import zstandard

from fleetlens.llm import queries
from fleetlens.llm.compression import judge_compression
from tests.llm.texts import (
    create_df,
    edge_case_rows,
    random_text,
    read_parquet_rows,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_metrics(doc_id, text):
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
        (
            len(zstandard.compress(text.encode(), 3)) / len(text.encode())
            if text
            else None
        ),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *edge_case_rows(),
        (1, "a b c\n \na b c\n \na b c\r\n<#> a a a a"),
        (2, "a b"),
        (3, "c a b c"),
    ]
    actual = (
        judge_compression(create_df(spark, rows, parts=1))
        .select(*BASE_COLUMNS, "ratio")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        compute_reference_metrics(*row) for row in rows
    )


def test_assigns_rejection_reasons(spark):
    # Synthetic noise and table text simulate encoded data and auto-generated pages.
    def make_noise(count):
        return " ".join(
            base64.b85encode(random.Random(n).randbytes(16)).decode()
            for n in range(count)
        )

    def make_table_text(count):
        return " ".join(f"product-code-{n}-is-in-stock" for n in range(count))

    expected = {
        random_text(0, 3000): None,
        random_text(0, 50): None,
        random_text(0, 49): "too few words",
        random_text(0, 30) + " buy it now" * 11: "repeated words",
        make_table_text(60): "repetitive",
        make_noise(60): "incompressible",
        f"{random_text(1, 3000)} {make_table_text(600)}": "repetitive chunks",
        f"{random_text(2, 3000)} {make_noise(600)}": "incompressible chunks",
    }
    actual = judge_compression(create_df(spark, enumerate(expected))).collect()
    assert [row.reason for row in sorted(actual)] == list(expected.values())
    assert all(row.kept == (row.reason is None) for row in actual)


def test_job_matches_reference_and_keeps_high_quality_documents(spark, corpus):
    actual = (
        queries.compression_quality(spark, corpus)
        .select(*BASE_COLUMNS, "ratio", "kept")
        .collect()
    )
    expected = [
        compute_reference_metrics(row["doc_id"], row["text"])
        for row in read_parquet_rows(corpus)
    ]
    assert sorted(row[:-1] for row in actual) == sorted(expected)
    high_quality_ids = {
        row["doc_id"] for row in read_parquet_rows(corpus, "labels") if row["quality"]
    }
    assert all(
        row.kept != row.base_failed for row in actual if row.doc_id in high_quality_ids
    )
