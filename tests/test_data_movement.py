"""Tests that jobs avoid unnecessary shuffles, broadcasts and oversized partitions."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlens import streaming
from fleetlens.operators import partitions
from fleetlens.operators.joins import bloom_prefilter
from fleetlens.plans import locks, sessions
from fleetlens.plans.sessions.loading import SNAPSHOT_TABLES
from fleetlens.sources.landed import read_table
from fleetlens.streaming.reports import pack_all_reports
from tests.support import assert_same_rows, list_data_files
from tests.test_query_plans import get_physical_plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def backlog(landing, monkeypatch) -> str:
    """Land 100 snapshots of 10 sessions with every row duplicated, enough to fill 10 tasks."""
    monkeypatch.setattr(partitions, "MAX_TASK_ROWS", 200)
    rows = [{"host": "h", "clock": n // 10, "pid": n % 10} for n in range(1_000)]
    landing.add("session_snapshots", 2 * rows)
    landing.add("monitored_hosts", [{"hostid": 1, "name": "h"}])
    for table in ("lock_snapshots", "statement_stats", "item_history", "metric_items"):
        landing.add(table)
    return landing.source


def rows_per_file(path: str) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in list_data_files(path)]


def get_final_plan(df) -> str:
    """Run the query and return its final adaptive plan, printed before the outermost initial plan."""
    df.collect()
    return get_physical_plan(df).partition("\n+- == Initial Plan ==")[0]


def make_lock_row(pid: int, relation: int, granted: bool) -> dict:
    lock_request = {"pid": pid, "relation": relation, "granted": granted}
    return {
        "host": "h",
        "clock": 1,
        "locktype": "relation",
        "mode": "ShareLock",
        **lock_request,
    }


def test_wait_graphs_are_never_broadcast(spark, landing, written_plans):
    deadlock_rows = [
        make_lock_row(1, 1, True),
        make_lock_row(2, 2, True),
        make_lock_row(1, 2, False),
        make_lock_row(2, 1, False),
    ]
    landing.add(
        "lock_snapshots",
        [*deadlock_rows, make_lock_row(3, 3, True), make_lock_row(4, 3, False)],
    )
    groups_df = locks.deadlock_groups(spark, landing.source)
    assert_same_rows(groups_df, [("h", 1, 1, 1, 2), ("h", 1, 2, 1, 2)])
    assert "Broadcast" not in "".join(
        [*written_plans[1:], get_physical_plan(groups_df)]
    )


def test_all_reports_share_one_session_scan(spark, awkward_fleet):
    snapshot_dfs = [
        read_table(spark, awkward_fleet, table) for table in SNAPSHOT_TABLES
    ]
    assert (
        len(
            re.findall(
                "FileScan .*datname", get_final_plan(pack_all_reports(*snapshot_dfs))
            )
        )
        == 1
    )


def test_packed_reports_are_written_without_extra_shuffle(
    spark, awkward_fleet, written_plans
):
    sessions.collect_session_reports(spark, awkward_fleet)
    (plan,) = written_plans
    assert "Exchange" not in plan.partition("ObjectHashAggregate")[0]


def test_stream_alerts_does_not_broadcast_polls(spark, landing, written_plans):
    landing.add(
        "node_polls", [{"host": "h", "clock": n, "error": "refused"} for n in (60, 120)]
    )
    events_df = streaming.stream_alerts(spark, landing.source)
    assert_same_rows(events_df, [("h", "collector_broken", 60, "open")])
    assert written_plans and "Broadcast" not in "".join(written_plans)


@pytest.mark.parametrize(("size", "most"), [(200, 300), (0, 10_000)])
def test_bloom_prefilter_has_no_false_negatives(spark, size, most):
    df = spark.range(10_000).select("id", F.nullif("id", F.lit(0)).alias("key"))
    filtered_rows = bloom_prefilter(
        df, df.where("id % 50 = 0"), ["key"], size
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(0, 10_000, 50))
    assert len(filtered_rows) <= most


def test_blocked_sessions_filters_unrelated_sessions_at_scan(spark, landing):
    landing.add(
        "lock_snapshots",
        [
            make_lock_row(1, 1, True),
            make_lock_row(2, 1, False),
            make_lock_row(3, 2, True),
        ],
    )
    landing.add(
        "session_snapshots", [{"host": "h", "clock": 1, "pid": n} for n in range(50)]
    )
    pairs_df = locks.blocked_sessions(spark, landing.source)
    assert [(row.blocked_pid, row.blocking_pid) for row in pairs_df.collect()] == [
        (2, 1)
    ]
    assert re.search(
        r"Filter .*xxhash64\(host#\d+, clock#\d+L, pid#", get_physical_plan(pairs_df)
    )


def test_full_dump_limits_rows_per_task(spark, backlog, output):
    assert sessions.activity_full_dump(spark, backlog, output).count() == 1_000
    assert max(rows_per_file(output)) <= 20


def test_snapshot_load_shuffles_each_table_once(spark, backlog, output, written_plans):
    sessions.load_snapshots(spark, backlog, output)
    load_plans = [plan for plan in written_plans if "LeftSemi" in plan]
    assert [len(re.findall(r"\bExchange ", plan)) for plan in load_plans] == [1, 1, 1]
    assert sum(rows_per_file(f"{output}/session_snapshots")) == 1_000


def test_host_activity_report_does_not_broadcast_sessions(spark, landing, backlog):
    landing.add(
        "lock_snapshots",
        [
            make_lock_row(1, 1, True),
            make_lock_row(2, 1, False),
            make_lock_row(99, 1, False),
        ],
    )
    report_df = sessions.host_activity_report(spark, backlog)
    assert not re.search(r"BroadcastHashJoin \[_key", get_physical_plan(report_df))
    assert_same_rows(report_df, [("h", 0, 100, 0, 1, 1, None, None)])


def test_longest_statements_panel_loads_and_writes_in_bounded_memory(
    spark, backlog, output, written_plans
):
    sessions.longest_statements_now(spark, backlog, output)
    assert max(rows_per_file(f"{output}/session_snapshots")) <= 200
    aggregation_plans = [plan for plan in written_plans if "collect_set" in plan]
    assert aggregation_plans and all(
        re.search("ShuffledHashJoin .*LeftOuter", plan) for plan in aggregation_plans
    )
