"""Tests common to all operators: empty input, column name collisions and physical plans."""

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.compression import judge_compression
from fleetlens.llm.fingerprints import fingerprint_documents
from fleetlens.llm.licenses import scan_licenses
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.near_duplicates import drop_near_duplicates
from fleetlens.llm.pieces import encode_documents
from fleetlens.llm.queries import TRAINING_MIX, URL_RULES
from fleetlens.llm.sharding import assign_shards, create_initial_slot_map
from fleetlens.llm.substrings import remove_repeated_passages
from fleetlens.llm.toxicity import fit_toxicity, score_toxicity
from fleetlens.llm.urls import apply_url_rules
from tests.llm.texts import create_df, random_text

SCHEMA = "doc_id long, text string, source string, url string, toxic int"
OPERATORS = {
    "toxicity": (lambda docs: score_toxicity(docs, fit_toxicity(docs, docs)), "score"),
    "substrings": (remove_repeated_passages, "n_words"),
    "fingerprints": (fingerprint_documents, "fingerprint"),
    "sharding": (
        lambda docs: assign_shards(docs, create_initial_slot_map(docs, 2)),
        "shard",
    ),
    "licenses": (scan_licenses, "licenses"),
    "pieces": (encode_documents, "n_tokens"),
    "compression": (judge_compression, "kept"),
    "mixing": (lambda docs: mix_sources(docs, TRAINING_MIX).documents(), "epoch"),
    "urls": (lambda pages: apply_url_rules(pages, URL_RULES), "verdict"),
    "near_duplicates": (drop_near_duplicates, None),
}
INTERNAL_COLUMN_NAMES = [
    "id",
    "digest",
    "row",
    "md5",
    "node",
    "offset",
    "words",
    "count",
    "range",
    "a.b",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name][0](create_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_unless_overwritten_by_output(spark, name):
    operator, output_col = OPERATORS[name]
    docs = create_df(
        spark,
        [(n, random_text(n, 60), None, "http://a.com/", None) for n in range(4)],
        SCHEMA,
    )
    extra_cols = INTERNAL_COLUMN_NAMES + ([output_col.upper()] if output_col else [])
    result_df = operator(
        docs.select("*", *[F.lit("mine").alias(column) for column in extra_cols])
    )
    rows = result_df.collect()
    assert {row.doc_id for row in rows} == {0, 1, 2, 3}
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert not output_col or rows[0][output_col] != "mine"
    assert name == "fingerprints" or all(
        rows[0][column] == "mine" for column in INTERNAL_COLUMN_NAMES
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    assert name not in ("fingerprints", "mixing") or "Arrow" not in plan
