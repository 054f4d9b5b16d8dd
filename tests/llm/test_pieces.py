"""Test SentencePiece encoding against the reference ``sentencepiece`` library."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlens.llm import queries
from fleetlens.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode,
    encode_documents,
    load_vocabulary,
)
from fleetlens.llm.suffixes import SuffixArray
from tests.llm.texts import create_df, edge_case_rows, read_parquet_rows


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2), min_size=1, max_size=5))
def test_binary_search_finds_every_occurrence(text, pattern):
    index = SuffixArray(np.array([*text, 9]), 5)
    [low], [high] = index.find(np.array([pattern]), np.array([len(pattern)]))
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.order[low:high]) == expected


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n▁=-.aeint", max_size=120), min_size=1))
def test_encoding_matches_library_for_arbitrary_text(library, texts):
    assert encode(load_vocabulary(), pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_encoding_matches_library_for_tied_merges_and_full_vocabulary(library):
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    texts = [f"a{char * count}b" for char in " =-*." for count in range(70)]
    texts += [left + right for left, right in zip(pieces, pieces[::-1])]
    assert encode(load_vocabulary(), pa.array(texts)).to_pylist() == library.encode(
        texts
    )


def test_edge_case_rows_round_trip(spark, library):
    docs_df = create_df(spark, [*edge_case_rows(), (1, "a▁b")]).selectExpr(
        "*", "coalesce(text, '') AS original"
    )
    result = decode_documents(encode_documents(docs_df)).collect()
    assert len(result) == len(edge_case_rows()) + 1
    for row in result:
        assert row.token_ids == library.encode(row.original) and row.n_tokens == len(
            row.token_ids
        )
        assert row.text == row.original.replace("▁", " ")
        assert row.round_trip == (row.doc_id != 1)


def test_decoding_handles_missing_and_invalid_token_ids(spark, library):
    hello_ids = library.encode("hello")
    truncated_utf8_ids = [library.piece_to_id("<0xE2>")]
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, None, -5, 99_999, 2]),
        (4, truncated_utf8_ids),
    ]
    result = decode_documents(
        create_df(spark, rows, "doc_id long, token_ids array<int>")
    ).collect()
    assert {row.doc_id: row.text for row in result} == {
        1: "",
        2: "",
        3: "hello",
        4: "�",
    }


def test_job_matches_library(spark, corpus, library):
    expected = {
        row["doc_id"]: library.encode(row["text"]) for row in read_parquet_rows(corpus)
    }
    result = queries.sentence_pieces(spark, corpus).collect()
    assert {row.doc_id: row.token_ids for row in result if row.round_trip} == expected
