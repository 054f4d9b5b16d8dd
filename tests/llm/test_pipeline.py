"""End-to-end tests for the five-stage corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm.corpus import read_corpus
from fleetlens.llm.pieces import decode_documents
from fleetlens.session import materialize
from tests.llm.texts import (
    replace_random_words,
    edge_case_rows,
    random_text,
    write_corpus,
    split_words,
)


def test_each_stage_transforms_corpus(spark, tmp_path):
    # "grobnik" is a synthetic toxic term used for this test.
    passage = random_text("passage", 60)
    original = random_text("original", 200)
    texts = {
        n: f"{random_text(n, 80)}{' grobnik' if n < 10 else ''}" for n in range(100)
    }
    texts |= {
        100: f"{random_text(100, 80)} g r 0 b n 1 k",
        101: original,
        102: replace_random_words(original, 2),
        103: original,
        104: f"{passage} {random_text(104, 80)}",
        105: f"{passage} {random_text(105, 80)}",
    }
    rows = [
        (n, text, ["web", "books", None][(n or 0) % 3])
        for n, text in [*texts.items(), *edge_case_rows()]
    ]
    corpus_dir = write_corpus(tmp_path, rows, [(n, int(n < 10)) for n in range(100)])
    conflicting_columns = {
        name: F.lit("mine") for name in ("score", "spans", "epoch", "rest")
    }
    docs_df = read_corpus(spark, corpus_dir).withColumns(conflicting_columns)
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs[name] = docs_df.collect()

    def get_doc_ids(stage_name):
        return {row.doc_id for row in stage_outputs[stage_name]} & set(texts)

    assert set(texts) - get_doc_ids("toxicity") == {*range(10), 100}
    assert len(stage_outputs["toxicity"]) == len(rows) - 11
    assert get_doc_ids("toxicity") - get_doc_ids("near_dedup") == {102, 103}
    changed_rows = set(stage_outputs["substring_dedup"]) - set(
        stage_outputs["near_dedup"]
    )
    assert {(row.doc_id, row.text, row.n_chars) for row in changed_rows} == {
        (n, random_text(n, 80), len(random_text(n, 80))) for n in (104, 105)
    }
    deduped_word_count, mixed_word_count = (
        sum(len(split_words(row.text)) for row in stage_outputs[name])
        for name in ("substring_dedup", "mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * deduped_word_count, abs=2)
    decoded = decode_documents(docs_df).collect()
    assert sorted(row.text for row in decoded) == sorted(
        row.text for row in stage_outputs["mixing"]
    )
    assert all(row.round_trip and row.score == row.epoch == "mine" for row in decoded)


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert result_df.collect() == [] and "token_ids" in result_df.columns
