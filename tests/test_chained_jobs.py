"""Integration tests for jobs that consume the output of upstream jobs."""

import datetime
import re
from collections import Counter

import pytest

from fleetlens.functions.clocks import DAY
from fleetlens.plans import alerts, disks, locks, nodes, panels, sessions, statements
from fleetlens.plans.disks.discovery import DISCOVERY_KEY
from fleetlens.plans.panels.dumps import ACTIVITY_DUMP
from fleetlens.plans.sessions.collectors import DUMP_KEY
from fleetlens.sinks.versioned import VersionedTable
from tests.support import assert_same_rows, connect_duckdb, list_data_files


def session(clock, pid, age_seconds, query, host="h"):
    query_start = datetime.datetime.fromtimestamp(clock - age_seconds, datetime.UTC)
    details = {
        "datname": "ledger",
        "state": "active",
        "query_start": query_start,
        "query": query,
    }
    return {"host": host, "clock": clock, "pid": pid, **details}


def land_sessions(landing):
    landing.add(
        "monitored_hosts", [{"hostid": 1, "name": "h"}, {"hostid": 2, "name": "bare"}]
    )
    dump_item = {"itemid": 7, "hostid": 1, "name": ACTIVITY_DUMP, "item_key": DUMP_KEY}
    landing.add("metric_items", [dump_item])
    stored_dump = {
        "seq": 1,
        "itemid": 7,
        "clock": DAY,
        "value_text": '[{"query": "select old"}]',
    }
    landing.add("item_history", [stored_dump])
    landing.add("lock_snapshots")
    landing.add("statement_stats")
    rows = [
        session(5, 1, 1, "SELECT 0"),
        session(DAY, 1, 30, "SELECT 'É'"),
        session(DAY, 2, 9, "BEGIN"),
    ]
    other_host_rows = [
        session(DAY, 1, 4, "SELECT 2", host) for host in ("bare", "unknown")
    ]
    landing.add("session_snapshots", rows * 2 + other_host_rows)


def test_activity_panel_reads_loaded_snapshots(spark, landing, output):
    land_sessions(landing)
    sessions.load_snapshots(spark, landing.source, output)
    sources = f"{output},{landing.source}"
    sessions.collect_activity_dump(spark, sources, output, by_item=True)
    assert_same_rows(
        panels.panel_activity(spark, sources), [("h", 1, "select 'É'", 30.0)]
    )


def test_tag_and_application_panels_read_statement_series(spark, landing, output):
    land_sessions(landing)
    sessions.collect_statement_series(spark, landing.source, output)
    expected = [("h", 1, "SELECT 'É'", 30.0, 1), ("bare", 1, "SELECT 2", 4.0, 1)]
    for panel in (panels.panel_by_tag, panels.panel_by_application):
        assert_same_rows(panel(spark, f"{landing.source},{output}"), expected)


def test_collected_dump_overrides_stored_dump_and_is_written_once(
    spark, landing, output
):
    land_sessions(landing)
    latest_df = sessions.longest_statements_now(spark, landing.source, output)
    assert_same_rows(latest_df, [("h", 1, DAY, "select 'É'", 30.0, "collected")])
    assert_same_rows(
        spark.read.parquet(f"{output}/unfiled_samples").select("host"), [("bare",)]
    )
    files_before = list_data_files(output)
    as_of_df = sessions.longest_statements_now(spark, landing.source, output, as_of=7)
    assert_same_rows(as_of_df, [("h", 1, 5, "select 0", 3.0, "collected")])
    assert list_data_files(output) == files_before


def test_host_and_time_filters_are_pushed_down_to_loaded_tables(spark, landing, output):
    land_sessions(landing)
    assert sessions.host_activity_report(spark, landing.source, output).count() == 3
    filters = {"host": "h", "start": DAY, "end": DAY}
    report_df = sessions.host_activity_report(spark, landing.source, output, **filters)
    assert_same_rows(report_df, [("h", DAY, 1, 2, 0, None, 30.0, "SELECT 'É'")])
    active_df = sessions.active_sessions(spark, output, **filters)
    assert active_df.columns == sessions.active_sessions(spark, landing.source).columns
    assert active_df.count() == 2
    for job in (sessions.wait_queries, locks.blocked_sessions):
        execution = job(spark, output, **filters)._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        assert re.search(r"PartitionFilters: \[.*day#\d+ >= 1970-01-02", plan)
        assert "EqualTo(host,h)" in plan


@pytest.mark.parametrize(
    "job",
    [
        alerts.alert_agent_unreachable,
        alerts.alert_node_down,
        locks.lock_wait_episodes,
        nodes.collect_replica_status,
        statements.slowest_statements,
    ],
)
def test_host_filter_matches_subset_of_fleet_results(spark, fleet, job):
    rows = job(spark, fleet).collect()
    [(host, count)] = Counter(row.host for row in rows).most_common(1)
    assert count < len(rows)
    assert_same_rows(
        job(spark, fleet, host=host), [row for row in rows if row.host == host]
    )


def test_no_data_alert_for_single_host_uses_fleet_time_range(spark, landing):
    landing.add(
        "monitored_hosts", [{"hostid": 1, "name": "h"}, {"hostid": 2, "name": "steady"}]
    )
    healthy_polls = [
        {"host": "steady", "clock": clock} for clock in range(0, 3000, 100)
    ]
    landing.add("node_polls", [{"host": "h", "clock": 0}, *healthy_polls])

    def get_alert_periods(**filters):
        alerts_df = alerts.alert_no_data(spark, landing.source, **filters)
        return alerts_df.select("host", "start_clock", "end_clock")

    assert_same_rows(get_alert_periods(host="h"), [("h", 600, None)])
    assert_same_rows(get_alert_periods(host="h", start=1000), [("h", 1600, None)])
    assert get_alert_periods(host="h", end=500).isEmpty()
    assert get_alert_periods(host="steady").isEmpty()


def test_lost_disk_items_are_marked_retired_and_reactivated(spark, landing, output):
    export_xml = f"""<zabbix_export><version>5.4</version><templates><template><template>t</template>
        <discovery_rules><discovery_rule><key>{DISCOVERY_KEY}</key><item_prototypes>
        <item_prototype><name>n</name><key>io[{{#DEVICENAME}}]</key></item_prototype>
        </item_prototypes></discovery_rule></discovery_rules>
        </template></templates></zabbix_export>"""
    landing.add(
        "template_exports", [{"export_id": 1, "file_name": "f", "xml_text": export_xml}]
    )
    landing.add(
        "monitored_hosts", [{"hostid": 1, "name": "h"}, {"hostid": 2, "name": "silent"}]
    )
    keys = [
        (1, "io[old]"),
        (1, "io[old]"),
        (1, "io[lost]"),
        (1, "io[ghost]"),
        (1, "io[]"),
        (2, "io[x]"),
    ]
    items = [
        {"itemid": n, "hostid": host_id, "item_key": key}
        for n, (host_id, key) in enumerate(keys)
    ]
    landing.add("metric_items", items)

    def add_disk_poll(day, *devices):
        landing.add(
            "disk_lines",
            [{"host": "h", "clock": day * DAY, "device": device} for device in devices],
        )

    def read_catalog():
        catalog_df = VersionedTable(spark, f"{output}/item_catalog", ["itemid"]).read()
        return catalog_df.selectExpr("least(itemid, 6)", "item_key", "retire_after")

    add_disk_poll(0, "old")
    add_disk_poll(1, "lost")
    add_disk_poll(15, "new", "loop0")
    assert_same_rows(
        disks.retire_lost_disk_items(spark, landing.source, output),
        [
            (1, "io[old]", "old", "retire", 14 * DAY, 0),
            (1, "io[ghost]", "ghost", "retire", 14 * DAY, 3),
            (1, "io[lost]", "lost", "mark", 15 * DAY, 2),
            (1, "io[new]", "new", "keep", None, None),
        ],
    )
    other_items = [(4, "io[]", None), (5, "io[x]", None), (6, "io[new]", None)]
    assert_same_rows(read_catalog(), [(2, "io[lost]", 15 * DAY), *other_items])
    files_before = list_data_files(output)
    disks.retire_lost_disk_items(spark, landing.source, output)
    assert list_data_files(output) == files_before
    add_disk_poll(16, "new", "lost")
    disks.retire_lost_disk_items(spark, landing.source, output)
    assert_same_rows(read_catalog(), [(2, "io[lost]", None), *other_items])
