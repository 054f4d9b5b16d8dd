"""Tests that jobs avoid redundant scans and recomputation while still handling edge-case rows."""

import json
import re
from collections.abc import Callable

import pytest

from fleetlens import streaming
from fleetlens.operators import partitions
from fleetlens.plans import logs, sessions
from fleetlens.plans.logs import events
from fleetlens.plans.panels.dumps import ACTIVITY_DUMP
from fleetlens.plans.sessions import collectors
from fleetlens.session import cached, run_together
from tests.support import assert_same_rows, create_df
from tests.test_chained_jobs import session
from tests.test_data_movement import make_lock_row
from tests.test_query_plans import get_physical_plan

# This prefix and all log lines below are synthetic test data.
LOG_PREFIX = "[patroni] 2025-03-09 00:00:00,000 INFO: "


@pytest.fixture
def rows_read(spark) -> Callable[[], int]:
    """Return a function that counts the rows read by Spark tasks since the test started."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_input_rows_by_stage() -> dict[int, int]:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        java_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(stages)
        return {stage.stageId(): stage.inputRecords() for stage in java_stages}

    baseline_stage_id = max(get_input_rows_by_stage(), default=-1)
    return lambda: sum(
        count
        for stage_id, count in get_input_rows_by_stage().items()
        if stage_id > baseline_stage_id
    )


def make_session_rows() -> list[dict]:
    return [{"host": "h", "clock": 1 + n // 100, "pid": n % 100} for n in range(10_000)]


def test_task_estimate_for_summary_matches_source_table(spark, monkeypatch):
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 1_000)
    sessions_df = create_df(spark, "session_snapshots", make_session_rows())
    summary_df = sessions_df.groupBy("clock").count()
    assert (
        partitions.estimate_task_count(summary_df, "count")
        == partitions.estimate_task_count(sessions_df)
        == 10
    )
    assert partitions.estimate_task_count(summary_df.limit(0), "count") == 2


@pytest.mark.parametrize("large", ["session_snapshots", "lock_snapshots"])
def test_report_stream_scans_staged_table_twice(spark, landing, rows_read, large):
    tables = {
        "session_snapshots": make_session_rows()[:3],
        "lock_snapshots": [make_lock_row(1, 1, True), make_lock_row(2, 1, False)],
        "statement_stats": [],
    }
    tables[large] += [make_lock_row(0, 2, True) | row for row in make_session_rows()]
    for table, rows in tables.items():
        landing.add(table, rows)
    samples_df = streaming.stream_reports(spark, landing.source)
    # Staging the batch adds one full scan, and the emptiness check adds a partial scan.
    assert 30_000 <= rows_read() < 40_000
    locked_df = samples_df.where(samples_df.item_key == collectors.LOCKED_KEY).where(
        "entries > 0"
    )
    assert_same_rows(locked_df.select("clock", "entries"), [(1, 1)])


def test_report_stream_handles_null_keys_duplicates_and_early_locks(
    spark, landing, output, tmp_path
):
    non_null_key = {"host": "h", "clock": 1}
    snapshot_keys = [
        non_null_key,
        non_null_key | {"host": None},
        non_null_key | {"clock": None},
    ]
    lock_rows = [
        make_lock_row(1, 1, True),
        make_lock_row(2, 1, False),
        make_lock_row(None, 2, False),
        make_lock_row(1, 2, True),
    ]
    session_rows = [
        {"pid": 1, "state": "active", "query": "select"},
        {"pid": 2, "query": None},
    ]
    landing.add("statement_stats")
    landing.add(
        "session_snapshots",
        2 * [row | key for key in snapshot_keys for row in session_rows],
    )
    snapshot_keys.append(non_null_key | {"host": "early"})
    landing.add(
        "lock_snapshots", 2 * [row | key for key in snapshot_keys for row in lock_rows]
    )
    samples_df = streaming.stream_reports(
        spark, landing.source, output, f"{tmp_path}/progress"
    )
    samples_by_key = {
        (row.host, row.clock, row.item_key): row for row in samples_df.collect()
    }

    def get_entry_counts(host: str | None, clock: int | None) -> list[int | None]:
        item_keys = (*collectors.REPORT_KEYS, collectors.DUMP_KEY)
        return [samples_by_key[host, clock, key].entries for key in item_keys]

    assert samples_df.count() == 15
    assert get_entry_counts("h", 1) == [1, 1, 2, 1, 1]
    assert (
        get_entry_counts(None, 1) == get_entry_counts("h", None) == [1, 1, None, 0, 1]
    )
    [pair] = json.loads(samples_by_key["h", 1, collectors.LOCKED_KEY].payload)
    assert (pair["blocked_pid"], pair["blocking_pid"]) == (2, 1)
    early_locks_df = spark.read.parquet(f"{tmp_path}/progress/early_locks")
    assert_same_rows(
        early_locks_df.select("host", "pid", "relation"),
        [("early", 1, 1), ("early", 2, 1)],
    )


def land_catalog(landing, *host_names: str | None) -> None:
    """Register hosts and assign item 7 to the first host's activity dumps."""
    landing.add(
        "monitored_hosts",
        [{"hostid": n, "name": name} for n, name in enumerate(host_names)],
    )
    item = {
        "itemid": 7,
        "hostid": 0,
        "name": ACTIVITY_DUMP,
        "item_key": collectors.DUMP_KEY,
    }
    landing.add("metric_items", [item, {"itemid": 1, "hostid": 0, "item_key": "other"}])


def test_live_panel_counts_and_validates_sessions_in_one_scan(
    spark, landing, rows_read
):
    land_catalog(landing, "h")
    landing.add("item_history")
    landing.add(
        "session_snapshots", [*make_session_rows(), session(101, 1, 3, "select 1")]
    )
    result_df = sessions.longest_statements_now(spark, landing.source)
    assert_same_rows(result_df, [("h", 1, 101, "select 1", 3.0, "collected")])
    # Four scans: validate the sessions, sample time ranges, write, and read back for the dumps.
    assert 40_000 <= rows_read() < 45_000


def test_live_panel_finds_latest_clock_without_scanning_old_history(
    spark, landing, rows_read
):
    land_catalog(landing, "h")
    landing.add(
        "item_history", [{"seq": n, "itemid": 1, "clock": n} for n in range(10_000)]
    )
    landing.add("item_history", [{"seq": 10_000, "itemid": 1, "clock": 20_005}])
    landing.add("session_snapshots", [session(20_000, 1, 3, "select 1")])
    result_df = sessions.longest_statements_now(spark, landing.source)
    assert_same_rows(result_df, [("h", 1, 20_000, "select 1", 8.0, "collected")])
    assert 0 < rows_read() < 1_000


def test_dumps_without_catalog_item_do_not_advance_latest_clock(spark, landing):
    land_catalog(landing, "h", "bare")
    dump = '[{"query": "select 1", "duration": 2}]'
    landing.add(
        "item_history", [{"seq": 1, "itemid": 7, "clock": -5, "value_text": dump}]
    )
    landing.add("session_snapshots", [session(9_000, 1, 3, "select 2", "bare")])
    result_df = sessions.longest_statements_now(spark, landing.source)
    assert_same_rows(result_df, [("h", 1, -5, "select 1", 2.0, "stored")])


@pytest.mark.parametrize("names", [("h", "h"), ("h", None, None)])
def test_snapshot_load_preserves_null_keys_and_deduplicates(
    spark, landing, output, names
):
    land_catalog(landing, *names)
    landing.add("item_history")
    keys = [(host, clock) for host in ("h", "unknown", None) for clock in (9, None)]
    landing.add(
        "session_snapshots",
        2 * [{"host": host, "clock": clock} for host, clock in keys],
    )
    for _ in range(2):
        assert (
            sessions.longest_statements_now(spark, landing.source, output).count() == 0
        )
    for table, is_known_host in (
        ("session_snapshots", True),
        ("snapshot_quarantine", False),
    ):
        written_df = spark.read.parquet(f"{output}/{table}").select("host", "clock")
        assert_same_rows(
            written_df, [key for key in keys if (key[0] in names) == is_known_host]
        )
    quarantined_df = spark.read.parquet(f"{output}/snapshot_quarantine")
    assert quarantined_df.columns == ["host", "clock", "record", "source", "day"]


def test_continuation_lines_use_two_scans_and_prune_header_column(spark):
    lines_df = create_df(
        spark, "log_lines", [("h", "f", 1, f"{LOG_PREFIX}a"), ("h", "f", 2, "b")]
    )
    with cached(events.parse_lines(lines_df)) as parsed_df:
        continuations_df = events.get_continuation_lines(parsed_df)
        scans = re.findall("InMemoryTableScan .*", get_physical_plan(continuations_df))
        assert_same_rows(continuations_df, [("h", "f", 2, "b", 1)])
    assert len(scans) == 2 and "header" not in "".join(scans)


def test_log_caches_are_materialized_before_concurrent_writes(
    spark, landing, monkeypatch
):
    spark_context = spark.sparkContext._jsc.sc()
    materialized_ids = []

    def get_fully_cached_rdd_ids() -> set[int]:
        spark_context.listenerBus().waitUntilEmpty()
        rdd_infos = spark_context.getRDDStorageInfo()
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    def run_together_spy(*args) -> list:
        materialized_ids.extend(get_fully_cached_rdd_ids() - baseline_ids)
        return run_together(*args)

    baseline_ids = get_fully_cached_rdd_ids()
    monkeypatch.setattr(events, "run_together", run_together_spy)
    landing.add(
        "log_lines", [{"host": "h", "file": "f", "line_no": 1, "line": LOG_PREFIX}]
    )
    assert logs.log_events(spark, landing.source).count() == 1
    assert len(materialized_ids) == 2


def test_log_events_handle_null_keys_duplicate_line_numbers_and_gaps(
    spark, landing, output
):
    invalid_date_prefix = LOG_PREFIX.replace("03-09", "02-30")
    lines = [
        ("h", None, "unnumbered"),
        ("h", None, f"{LOG_PREFIX}unnumbered"),
        ("h", 1, "early"),
        ("h", 2, f"{LOG_PREFIX}a"),
        ("h", 2, f"{LOG_PREFIX}b"),
        ("h", 2, "same number"),
        ("h", 3, None),
        ("h", 4, ""),
        ("h", 90_000, invalid_date_prefix),
        ("h", 90_001, LOG_PREFIX),
        (None, 1, f"{LOG_PREFIX}no host"),
        (None, 2, "tail"),
    ]
    rows = [
        {"host": host, "file": "f", "line_no": n, "line": line}
        for host, n, line in lines
    ]
    landing.add("log_lines", 2 * rows)
    continuation_text = f"\nsame number\n\n{invalid_date_prefix}"
    assert_same_rows(
        logs.log_events(spark, landing.source, output).select(
            "host", "line_no", "message"
        ),
        [
            ("h", None, "unnumbered"),
            ("h", 2, f"a{continuation_text}"),
            ("h", 2, f"b{continuation_text}"),
            ("h", 90_001, ""),
            (None, 1, "no host"),
        ],
    )
    quarantined_df = spark.read.parquet(f"{output}/log_line_quarantine")
    assert_same_rows(
        quarantined_df, [("h", "f", None, "unnumbered"), ("h", "f", 1, "early")]
    )
