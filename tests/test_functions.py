"""Unit tests for column expressions using hand-picked inputs."""

import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import clocks, documents, keys, statements
from tests.support import create_df


def apply_to_values(spark, function, data_type, values):
    df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    results = dict(df.select("place", function(F.col("value"))).collect())
    return [results[index] for index in range(len(values))]


def assert_function_results(spark, function, data_type, cases):
    assert (
        dict(zip(cases, apply_to_values(spark, function, data_type, list(cases))))
        == cases
    )


@pytest.mark.parametrize(
    ("predicate", "kept"),
    [
        (
            statements.lacks_control_prefix,
            ["rollback", "SELECT 1", " select", "drop t", "\n"],
        ),
        (statements.is_work_statement, ["SELECT 1"]),
        (statements.is_panel_statement, ["drop t"]),
        (partial(statements.is_panel_statement, any_case=True), ["SELECT 1", "drop t"]),
        (
            statements.is_not_bare_control,
            ["set x=1", "settle", "end\n", "SELECT 1", " select", "drop t", "", "\n"],
        ),
    ],
)
def test_statement_filters_keep_expected_queries(spark, predicate, kept):
    queries = [
        "BEGIN",
        "rollback",
        "set x=1",
        "settle",
        "end\n",
        "SELECT 1",
        " select",
        "drop t",
    ]
    queries += ["", "\n", None]
    matches = apply_to_values(spark, predicate, "string", queries)
    assert [query for query, is_match in zip(queries, matches) if is_match] == kept


def test_parses_durations_to_seconds(spark):
    cases = {
        "30": 30,
        "2m": 120,
        "1w": 604_800,
        "{$DELAY}": None,
        "1.5h": None,
        "5m\n": None,
    }
    assert_function_results(
        spark,
        clocks.duration_seconds,
        "string",
        {**cases, f"{2**62}w": None, None: None},
    )


def test_days_and_buckets_round_down_before_and_after_epoch(spark):
    day_cases = {-1: datetime.date(1969, 12, 31), 86_399: datetime.date(1970, 1, 1)}
    assert_function_results(spark, clocks.day_of, "bigint", day_cases)
    assert_function_results(
        spark,
        lambda clock: clocks.floor_to_bucket(clock, 600),
        "bigint",
        {-1: -600, 599: 0, 600: 600},
    )


def test_timestamps_require_offset_and_format_as_utc(spark):
    cases = {
        "2025-03-09t03:22:54.765280+03:00": "2025-03-09 00:22:54.76528+00",
        "2025-03-09T00:00:10Z": "2025-03-09 00:00:10+00",
        "2025-03-09T00:00:10": None,
        "2025-02-30T00:00:10Z": None,
    }
    assert_function_results(
        spark,
        lambda text: clocks.format_utc(clocks.parse_instant(text)),
        "string",
        cases,
    )


def test_parse_json_returns_null_for_malformed_documents(spark):
    # The malformed documents are synthetic test data.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{'a': 1}",
        '{"a": 1',
        '{"a": NaN}',
        "",
    ]
    cases = {
        ' {"a": 1}\n': True,
        "[]": True,
        None: False,
        **dict.fromkeys(malformed, False),
    }
    assert_function_results(
        spark, lambda text: documents.parse_json(text).isNotNull(), "string", cases
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("string", [None, None, "1", None, None, None]),
        ("bigint", [1, None, None, None, None, None]),
        ("double", [1.0, 1.5, None, None, None, None]),
        ("boolean", [None, None, None, True, None, None]),
    ],
)
def test_variant_as_type_returns_null_on_type_mismatch(spark, data_type, expected):
    def extract_field(json_col):
        parsed = documents.read_json(json_col, "struct<a: struct<b: variant>>")
        return documents.variant_as_type(parsed["a"]["b"], data_type)

    json_strings = [
        f'{{"a": {{"b": {value}}}}}'
        for value in ("1", "1.5", '"1"', "true", "null", "[1]")
    ]
    assert apply_to_values(spark, extract_field, "string", json_strings) == expected


def test_array_size_is_null_for_non_arrays(spark):
    def get_array_size(json_col):
        return F.array_size(
            documents.read_json(json_col, "struct<a: array<struct<>>>")["a"]
        )

    cases = {
        '{"a": [{}, 1, null, "x", []]}': 5,
        '{"a": []}': 0,
        '{"a": "[1]"}': None,
        "{}": None,
    }
    assert_function_results(
        spark,
        get_array_size,
        "string",
        {**cases, '{"a": {}}': None, '[{"a": []}]': None},
    )


def test_catalog_json_paths_extract_only_scalars(spark):
    parsed = documents.parse_json(F.lit('{"a": [1.5, {"b c": true}], "d": {}}'))
    cases = {"$.a[0]": "1.5", "$.a[1].b c": "true", "$.a": None, "$.d": None, "$": None}
    malformed = {"a": None, "$..[": None, None: None}
    assert_function_results(
        spark, partial(documents.scalar_at, parsed), "string", {**cases, **malformed}
    )


def test_extracts_item_key_parameters(spark):
    assert_function_results(
        spark,
        keys.first_parameter,
        "string",
        {"a[x,y]": "x", "a[x": "x", "a[]": "", "a": ""},
    )
    assert_function_results(
        spark,
        keys.parameter_text,
        "string",
        {"a[x,[y]]": "x,[y]", "a[]": "", "a[x": None},
    )
