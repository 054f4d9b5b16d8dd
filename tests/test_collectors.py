"""Tests for the samples and reports written by the collectors."""

import datetime
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens import streaming
from fleetlens.plans import disks, locks, nodes, sessions, statements
from fleetlens.plans.sessions import collectors
from fleetlens.plans.statements import reports as rankings
from fleetlens.sinks.history import read_samples
from fleetlens.sql import load_sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    list_data_files,
    read_landed_rows,
)

# Name of the reference SQL query that defines the expected entries of each payload.
PAYLOAD_NAMES_BY_KEY = {
    collectors.WAIT_QUERIES_KEY: "wait_queries",
    collectors.ACTIVE_KEY: "active_sessions",
    collectors.CONNECTIONS_KEY: "connection_counts",
    collectors.LOCKED_KEY: "blocked_sessions",
    collectors.DUMP_KEY: "collect_activity_dump",
    collectors.FULL_DUMP_KEY: "activity_full_dump",
    rankings.DUMP_KEY: "collect_statement_dump",
    rankings.WHOLE_NUMBER_DUMP_KEY: "top_statements_integer",
    rankings.SLOWEST_KEY: "slowest_statements",
}

SESSION_ROW = {"host": "h", "clock": 100, "pid": 1, "state": "idle", "query": "BEGIN"}
STATEMENT_ROW = {
    **{
        "host": "h",
        "clock": 100,
        "queryid": 1,
        "dbid": 1,
        "userid": 1,
        "query": "commit",
    },
    **{"calls": 2, "rows": 7, "total_exec_time": 2.5, "mean_exec_time": 1.25},
    **{"min_exec_time": 0.5, "max_exec_time": 9.0},
}


def decode_value(value, data_type):
    is_timestamp = value and str(data_type).startswith("TIMESTAMP")
    return datetime.datetime.fromisoformat(value) if is_timestamp else value


def assert_payloads_match_sql(samples_df, source, keys):
    samples_by_key = defaultdict(list)
    for sample in samples_df.collect():
        samples_by_key[sample.item_key].append(sample)
    assert set(samples_by_key) == set(keys)
    for key, samples in samples_by_key.items():
        table = "statement_stats" if "statements" in key else "session_snapshots"
        snapshot_keys = {
            (row["host"], row["clock"]) for row in read_landed_rows(source, table)
        }
        assert Counter((sample.host, sample.clock) for sample in samples) == Counter(
            snapshot_keys
        )
        expected = connect_duckdb(source).sql(load_sql(PAYLOAD_NAMES_BY_KEY[key]))
        if "entries" in expected.columns:
            expected = expected.filter("entries > 0").project("* EXCLUDE (entries)")
        actual, schema = [], dict(zip(expected.columns, expected.types))
        for sample in samples:
            payload = json.loads(sample.payload)
            assert sample.entries == len(payload)
            for pos, entry in enumerate(payload, 1):
                row_key = {"host": sample.host, "clock": sample.clock, "pos": pos}
                assert entry.keys() == schema.keys() - row_key.keys()
                actual.append(
                    [
                        decode_value((row_key | entry)[name], schema[name])
                        for name in schema
                    ]
                )
        assert_same_rows(actual, expected.fetchall())


@pytest.mark.parametrize("tables", ["awkward_fleet", "fleet"])
def test_session_report_payloads_match_reference_sql(spark, request, tables):
    source = request.getfixturevalue(tables)
    samples_df = sessions.collect_session_reports(spark, source)
    assert_payloads_match_sql(samples_df, source, collectors.REPORT_KEYS)
    for sample in samples_df.where(
        F.col("item_key") == collectors.LOCKED_KEY
    ).collect():
        pids = [pair["blocked_pid"] for pair in json.loads(sample.payload)]
        assert pids == sorted(pids)


def test_streaming_report_payloads_match_reference_sql(spark, awkward_fleet):
    samples_df = streaming.stream_reports(spark, awkward_fleet, extended=True)
    assert_payloads_match_sql(samples_df, awkward_fleet, PAYLOAD_NAMES_BY_KEY)


def test_collectors_write_to_shared_history_idempotently(spark, landing, output):
    landing.add("session_snapshots", [SESSION_ROW, SESSION_ROW])
    landing.add("lock_snapshots")
    landing.add("node_polls", [{"host": "h", "clock": 100, "in_recovery": True}])
    log_path = f"{output}/log"

    def run_collectors():
        return [
            sessions.collect_session_reports(
                spark, landing.source, output, log_path
            ).count(),
            sessions.collect_session_count(spark, landing.source, output).count(),
            nodes.collect_replica_status(spark, landing.source, output).count(),
        ]

    assert run_collectors() == [4, 1, 1]
    initial_files = list_data_files(output)
    assert run_collectors() == [4, 1, 1]
    assert list_data_files(output) == initial_files
    kind_counts_df = read_samples(spark, output).groupBy("kind").count()
    assert_same_rows(kind_counts_df, [("numeric", 2), ("text", 4)])
    assert spark.read.json(log_path).where("value_text = '[]'").count() == 3


@pytest.mark.parametrize(
    ("literal", "maximum", "whole_maximum"), [(False, 9.0, 9), (True, 0.0, 1)]
)
def test_statement_dump_formats_round_halves_differently(
    spark, landing, literal, maximum, whole_maximum
):
    landing.add("statement_stats", [STATEMENT_ROW])
    float_row = statements.collect_statement_dump(
        spark, landing.source, literal=literal
    ).first()
    assert float_row[5:] == (0.0, 1.0, maximum, 3.0, 2.0, 100.0)
    integer_row = statements.top_statements_integer(
        spark, landing.source, literal=literal
    ).first()
    assert integer_row[5:] == (1, 1, whole_maximum, 3, 3, 100)


def test_snapshot_with_only_control_statements_writes_empty_ranking(
    spark, landing, output
):
    landing.add("statement_stats", [STATEMENT_ROW])
    assert statements.slowest_statements(spark, landing.source, output).count() == 0
    assert read_samples(spark, output).first().value_text == "[]"


def test_costliest_statements_respects_as_of_timestamp(spark, landing):
    landing.add(
        "statement_stats",
        [
            {**STATEMENT_ROW, "clock": clock, "query": f"SELECT {clock}"}
            for clock in (100, 700, 1300)
        ],
    )
    panel_df = statements.costliest_statements_now(spark, landing.source, as_of=1299)
    assert_same_rows(panel_df.select("clock", "query"), [(700, "select 700")])


def test_waiters_are_reported_as_blockers_unless_granted_only(spark, landing):
    lock = {"host": "h", "clock": 100, "locktype": "relation", "mode": "x"}
    landing.add("session_snapshots", [{**SESSION_ROW, "pid": pid} for pid in (1, 2, 3)])
    landing.add(
        "lock_snapshots",
        [{**lock, "pid": pid, "granted": pid == 1} for pid in (1, 2, 3)],
    )

    def get_blocking_pairs(**options):
        report_df = locks.blocked_sessions(spark, landing.source, **options)
        return report_df.select("blocked_pid", "blocking_pid")

    assert_same_rows(get_blocking_pairs(), [(2, 1), (2, 3), (3, 1), (3, 2)])
    assert_same_rows(get_blocking_pairs(granted_only=True), [(2, 1), (3, 1)])


def test_custom_metric_runs_sql_and_rejects_missing_columns(spark, landing):
    landing.add("session_snapshots", [SESSION_ROW])
    metric_sql = "SELECT host, clock, max(pid) AS value_num FROM {snapshots} GROUP BY host, clock"
    samples_df = sessions.custom_metric(
        spark, landing.source, {"top_pid[]": metric_sql}
    )
    assert_same_rows(samples_df, [("h", "top_pid[]", 100, 1.0, None)])
    for columns in ("host, clock", "host, 1 AS value_num"):
        with pytest.raises(ValueError, match="must return host, clock"):
            invalid_metrics = {"bad[]": f"SELECT {columns} FROM {{snapshots}}"}
            sessions.custom_metric(spark, landing.source, invalid_metrics)


def test_malformed_disk_lines_are_quarantined(spark, landing, output):
    # The malformed line is synthetic test data.
    lines = {0: "0 " * 11, 60: "device is not ready", 120: "240 " * 11}
    landing.add(
        "disk_lines",
        [
            {"host": "h", "device": "sda", "clock": clock, "line": line}
            for clock, line in lines.items()
        ],
    )
    metrics_df = disks.disk_performance(spark, landing.source, output).where(
        "clock = 120"
    )
    values_by_key = {row.item_key: row.value for row in metrics_df.collect()}
    assert values_by_key["custom.vfs.dev.read.ops[sda]"] == 2.0
    assert values_by_key["custom.vfs.dev.write.sectors[sda]"] == 1024.0
    assert values_by_key["custom.vfs.dev.io.active[sda]"] == 240.0
    quarantined_df = spark.read.parquet(f"{output}/disk_line_quarantine")
    assert_same_rows(quarantined_df, [("h", 60, "sda", lines[60])])


def test_snapshot_load_is_incremental_and_preserves_values(spark, landing, output):
    query_start = datetime.datetime(2025, 3, 9, 0, 0, 0, 123_456, datetime.UTC)
    valid_row = {**SESSION_ROW, "query_start": query_start}
    unknown_host_row = {**SESSION_ROW, "host": "H"}
    landing.add("monitored_hosts", [{"hostid": 1, "name": "h"}])
    landing.add("lock_snapshots")
    landing.add("statement_stats")
    landing.add("session_snapshots", [valid_row, unknown_host_row])
    sessions.load_snapshots(spark, landing.source, output)
    landing.add(
        "session_snapshots", [valid_row, unknown_host_row, {**valid_row, "pid": 2}]
    )
    summary_df = sessions.load_snapshots(spark, landing.source, output)
    assert_same_rows(
        summary_df, [("session_snapshots", datetime.date(1970, 1, 1), 5, 2, 2, 1)]
    )
    loaded_df = spark.read.parquet(f"{output}/session_snapshots")
    assert_same_rows(
        loaded_df.select("pid", "query_start"), [(1, query_start), (2, query_start)]
    )
    quarantined_row = spark.read.parquet(f"{output}/snapshot_quarantine").first()
    assert quarantined_row.source == "session_snapshots"
    assert json.loads(quarantined_row.record).items() >= unknown_host_row.items()
