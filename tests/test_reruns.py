"""Tests that jobs with persisted tables give the same result over several runs as in one run."""

import json
import random

import pytest

from fleetlens.functions.clocks import DAY
from fleetlens.plans import alerts, catalog, logs, panels
from fleetlens.plans.panels.dumps import STATEMENT_DUMP
from fleetlens.sources.landed import read_table
from tests.awkward_fleet import MIDNIGHT, generate_edge_case_tables
from tests.support import (
    LandingZone,
    assert_same_rows,
    list_data_files,
    run_reference_sql,
)

TABLES = generate_edge_case_tables(seed=11)


def land_tables(landing, *tables, where=lambda row: True):
    for table in tables:
        landing.add(table, filter(where, TABLES[table]))


def test_reregistering_host_replaces_only_its_groups(spark, landing, tmp_path, output):
    hosts = [
        {"hostid": n, "name": f"h{n}", "metadata": "env=a;groups=x,y"} for n in (1, 2)
    ]
    landing.add("monitored_hosts", hosts)
    catalog.register_host_groups(spark, landing.source, output)
    second_landing = LandingZone(tmp_path / "later")
    second_landing.add("monitored_hosts", [{**hosts[0], "metadata": None}])
    expected = [(1, None, "h1", None), (2, "x", "h2", "a"), (2, "y", "h2", "a")]
    assert_same_rows(
        catalog.register_host_groups(spark, second_landing.source, output), expected
    )


def test_subsequent_run_closes_open_problems(spark, landing, output):
    land_tables(landing, "monitored_hosts")
    land_tables(
        landing,
        "node_polls",
        "agent_samples",
        where=lambda row: row["clock"] < MIDNIGHT,
    )
    assert (
        alerts.cluster_alerts(spark, landing.source, output)
        .where("end_clock IS NULL")
        .count()
    )
    land_tables(
        landing,
        "node_polls",
        "agent_samples",
        where=lambda row: row["clock"] >= MIDNIGHT,
    )
    problems_df = alerts.cluster_alerts(spark, landing.source, output)
    assert_same_rows(problems_df, run_reference_sql("cluster_alerts", landing.source))


def test_disabling_suppression_keeps_problems_for_all_rules(spark, awkward_fleet):
    problems_df = alerts.cluster_alerts(spark, awkward_fleet, suppress=False)
    poll_problems_df = problems_df.where("rule NOT IN ('no_data', 'agent_unreachable')")
    assert_same_rows(
        poll_problems_df, run_reference_sql("poll_rule_problems", awkward_fleet)
    )


def test_log_parsing_is_idempotent_and_quarantines_orphan_lines(spark, landing, output):
    # These log lines are synthetic test data.
    lines = [
        "\ttail of an event",
        "[patroni] 2025-03-09 00:00:00,250 INFO: a",
        None,
        "",
        "b",
    ]
    rows = [
        {"host": "h", "file": "f", "line_no": n, "line": line}
        for n, line in enumerate(lines)
    ]
    landing.add("log_lines", rows * 2)
    for _ in range(2):
        events_df = logs.log_events(spark, landing.source, output)
        assert_same_rows(
            events_df.select("line_no", "level", "message"), [(1, "INFO", "a\n\nb")]
        )
    quarantined_df = spark.read.parquet(f"{output}/log_line_quarantine")
    assert_same_rows(quarantined_df, [("h", "f", 0, lines[0])])


def test_malformed_dumps_are_quarantined(spark, landing, output):
    # The malformed dumps are synthetic test data.
    dumps = [
        '[{"query": "x", "_avg": "1", "avg_calls": 2}]',
        "[]",
        '{"query": "x"}',
        "[{",
        None,
    ]
    landing.add("monitored_hosts", [{"hostid": 1, "name": "h"}])
    item = {"itemid": 1, "hostid": 1, "name": "PostgreSQL: pg_stat_statements dump"}
    landing.add("metric_items", [item])
    landing.add(
        "item_history",
        [
            {"seq": n, "itemid": 1, "clock": n, "value_text": dump}
            for n, dump in enumerate(dumps)
        ],
    )
    statements_df = panels.unpack_statement_dumps(spark, landing.source, output)
    assert_same_rows(statements_df.select("clock", "query", "average"), [(0, "x", 2.0)])
    quarantined_df = spark.read.parquet(f"{output}/dump_quarantine")
    assert_same_rows(quarantined_df.select("seq"), [(2,), (3,), (4,)])


def make_history_row(seq, clock, **value_fields):
    return {"seq": seq, "itemid": 1, "clock": clock, **value_fields}


def make_activity_dump(seq, clock, *queries):
    return make_history_row(
        seq, clock, value_text=json.dumps([{"query": query} for query in queries])
    )


def make_counter_sample(seq, clock, value):
    return {
        "seq": seq,
        "host": "h",
        "item_key": "k",
        "clock": clock,
        "value_num": float(value),
    }


def make_disk_stats_row(clock, value):
    return {"host": "h", "clock": clock, "device": "sda", "line": f"{value} " * 11}


def make_node_poll(clock, state="running", host="h"):
    status_json = json.dumps({"state": state, "patroni": {"scope": "c"}})
    return {
        "host": host,
        "clock": clock,
        "status_json": status_json,
        "cluster_json": '{"members": []}',
    }


def make_log_row(line_no, line):
    return {"host": "h", "file": "f", "line_no": line_no, "line": line}


def land_one_item(landing):
    landing.add("monitored_hosts", [{"hostid": 1, "name": "h"}])
    item = {
        "itemid": 1,
        "hostid": 1,
        "item_key": "k",
        "name": STATEMENT_DUMP,
        "keep_trends": True,
    }
    steps = [{"type": "CHANGE_PER_SECOND"}]
    landing.add("metric_items", [{**item, "value_type": "FLOAT", "steps": steps}])
    landing.add("agent_samples")


def test_incremental_alerts_match_full_recompute_with_late_data(
    spark, landing, tmp_path, output
):
    rng = random.Random(5)
    hosts = [
        {"hostid": n, "name": name}
        for n, name in enumerate(["down", "flaky", "unheard"])
    ]
    clocks = range(0, 6 * DAY, 280)
    polls = [
        make_node_poll(clock, "stopped" if clock < 5 * DAY else "running", "down")
        for clock in clocks
    ]
    pings = [("down", clock) for clock in clocks] + [("unheard", 5 * DAY + 7)]
    for host in ("flaky", "unheard"):
        for clock in rng.sample(clocks, len(clocks) * 4 // 5):
            polls.append(
                make_node_poll(
                    clock, rng.choice(["running", "stopped", "stopped", None]), host
                )
            )
    pings += [("flaky", clock) for clock in rng.sample(clocks, len(clocks) * 9 // 10)]
    samples = [
        {"host": host, "item_key": "agent.ping", "clock": clock}
        for host, clock in pings
    ]

    def get_run_index(row):
        is_days_late = row["host"] == "flaky" and row["clock"] // 3000 == 40
        return (
            4
            if is_days_late
            else sum(row["clock"] >= day * DAY for day in (3, 3.5, 4.5))
        )

    landing.add("monitored_hosts", hosts)
    for run_index in range(5):
        incremental_landing = LandingZone(tmp_path / f"run {run_index}")
        incremental_landing.add("monitored_hosts", hosts)
        for zone in (landing, incremental_landing):
            zone.add(
                "node_polls", [row for row in polls if get_run_index(row) == run_index]
            )
            zone.add(
                "agent_samples",
                [row for row in samples if get_run_index(row) == run_index],
            )
        problems = alerts.cluster_alerts(
            spark, incremental_landing.source, output
        ).collect()
        assert_same_rows(problems, run_reference_sql("cluster_alerts", landing.source))
    assert [row[1:4] for row in problems if row.host == "down"] == [
        ("node_down", 0, 432_040)
    ]
    files_before = list_data_files(output)
    alerts.cluster_alerts(spark, incremental_landing.source, output)
    assert list_data_files(output) == files_before
