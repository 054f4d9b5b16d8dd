"""Test repeated-passage removal against a brute-force sliding-window search."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import queries
from fleetlens.llm.lempel_ziv import greedy_factors, unmatched_windows
from fleetlens.llm.substrings import remove_repeated_passages
from fleetlens.llm.suffixes import SuffixArray
from fleetlens.sql import load_sql
from tests.llm.texts import create_df, edge_case_rows, random_text, split_words


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def assert_matches_brute_force(spark, rows, width, **options):
    counts = Counter(
        window
        for _, text in rows
        for window in sliding_windows(split_words(text), width)
    )
    expected = Counter()
    for doc_id, text in rows:
        starts = [
            i
            for i, window in enumerate(sliding_windows(split_words(text), width))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = tuple(
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        )
        expected[
            doc_id,
            remaining_words,
            len(split_words(text)),
            len(removed_positions),
            frozenset(removed_positions),
        ] += 1
    result = remove_repeated_passages(
        create_df(spark, rows), width, **options
    ).collect()
    span_positions = [
        {start + offset for start, size in row.spans for offset in range(size)}
        for row in result
    ]
    assert expected == Counter(
        (
            row.doc_id,
            tuple(split_words(row.text)),
            row.n_words,
            row.n_removed,
            frozenset(removed_positions),
        )
        for row, removed_positions in zip(result, span_positions)
    )
    return {row.doc_id: row for row in result}


def test_removes_repeated_passages_and_handles_edge_cases(spark):
    passage = random_text("passage", 35)
    short_passage = random_text("short", 34)
    rows = [
        (1, f"keep  this\n{passage}\n\nand\tthis "),
        (2, passage.replace(" ", "\n")),
        (3, f"a {short_passage} b"),
        (4, f"c {short_passage} d"),
        (5, "la " * 36),
        (6, "lo " * 35),
        (7, f"{random_text('own', 40)} between {random_text('own', 40)}"),
        (8, passage.upper()),
    ]
    result = assert_matches_brute_force(spark, rows + edge_case_rows(), 35)
    assert result[1].text == "keep  this\nand\tthis "
    assert [result[doc_id].n_removed for doc_id in range(2, 9)] == [
        35,
        0,
        0,
        36,
        0,
        80,
        0,
    ]
    assert (result[900].text, result[902].text, result[907].text) == (
        None,
        " \t\r\n\v\f",
        "",
    )


@pytest.mark.parametrize("max_wordings", [2, 10_000])
def test_overlapping_matches_with_small_vocabulary(spark, max_wordings):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)]
    result = assert_matches_brute_force(spark, rows, 14, max_wordings=max_wordings)
    assert sum(0 < row.n_removed < row.n_words for row in result.values()) > 20


def test_finds_match_spanning_greedy_factor_boundary():
    index = SuffixArray(np.array([1, 2, 3, 4, 5, 90, 1, 2, 3, 4, 91, 3, 4, 5, 92]), 5)
    starts, lengths = greedy_factors(index, np.array([0]), np.array([5]))
    assert list(zip(starts, lengths)) == [(0, 4), (4, 1)]
    codes = np.array([1, 2, 3, 4, 5, 1, 2, 3, 4, 3, 4, 5])
    assert not len(unmatched_windows(codes, np.array([5, 4, 3]), np.zeros(3, bool), 3))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), min_size=4), st.booleans()), min_size=1
    )
)
def test_unmatched_windows_returns_exactly_the_unique_windows(phrases):
    counts = Counter(
        w
        for phrase, is_repeated in phrases
        for w in sliding_windows(phrase, 4) * (1 + is_repeated)
    )
    lengths = np.array([len(phrase) for phrase, _ in phrases])
    expected = [
        start + offset
        for start, (phrase, _) in zip(np.cumsum(lengths) - lengths, phrases)
        for offset, window in enumerate(sliding_windows(phrase, 4))
        if counts[window] == 1
    ]
    codes = np.concatenate([phrase for phrase, _ in phrases])
    repeated_mask = np.array([is_repeated for _, is_repeated in phrases])
    assert unmatched_windows(codes, lengths, repeated_mask, 4).tolist() == expected


def test_job_matches_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
    expected = connection.sql(load_sql("repeated_passages")).order("doc_id").fetchall()
    result = (
        queries.repeated_passages(spark, corpus).toArrow().sort_by("doc_id").to_pylist()
    )
    assert [tuple(row.values()) for row in result] == expected
