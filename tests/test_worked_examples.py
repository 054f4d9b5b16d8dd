"""Small test cases with hand-computed results, independent of the reference SQL."""

import json

import pytest

from fleetlens.plans import alerts, clusters, locks, panels
from fleetlens.plans.alerts.evaluation import suppress_dependents
from fleetlens.plans.alerts.rules import CLUSTER_RULES
from fleetlens.plans.panels.dumps import ACTIVITY_DUMP, STATEMENT_DUMP
from fleetlens.plans.panels.pairing import APPLICATION, pair_with_every_duration
from tests.support import assert_same_rows, create_df


def land_series(landing, *series):
    """Write one host and its items to the landing zone, each item with one value at clock 100."""
    landing.add("monitored_hosts", [{"hostid": 1, "name": "h"}])
    rows = [
        {"itemid": n, "seq": n, "hostid": 1, "clock": 100, **fields}
        for n, fields in enumerate(series)
    ]
    landing.add("metric_items", rows)
    landing.add("item_history", rows)


@pytest.mark.parametrize(("literal", "calls"), [(False, 2), (True, 9)])
def test_positional_join_uses_metrics_of_filtered_out_statement(
    spark, landing, literal, calls
):
    dump = json.dumps(
        [{"query": "BEGIN", "calls": 9}, {"query": "SELECT É", "calls": 2}]
    )
    land_series(landing, {"name": STATEMENT_DUMP, "value_text": dump})
    panel_df = panels.panel_statements_by_calls(spark, landing.source, literal=literal)
    assert_same_rows(panel_df.select("query", "calls"), [("select É", calls)])


@pytest.mark.parametrize(("literal", "duration"), [(False, 15.0), (True, None)])
def test_query_duration_includes_time_since_dump(spark, landing, literal, duration):
    dump = json.dumps([{"datname": "shop", "duration": 5, "query": "select 1"}])
    land_series(landing, {"name": ACTIVITY_DUMP, "value_text": dump})
    options = {"database": "^shop$", "literal": literal}
    panel_df = panels.panel_activity(spark, landing.source, as_of=110, **options)
    assert_same_rows(panel_df, [("h", 1, "select 1", duration)])
    assert (
        panels.panel_activity(spark, landing.source, as_of=700, **options).count() == 0
    )


@pytest.mark.parametrize(
    ("literal", "pairs"),
    [(False, [("b", 2), ("a", 1)]), (True, [("a", 2), ("b", 2), ("a", 1), ("b", 1)])],
)
def test_queries_join_durations_by_key_or_cross_join(spark, landing, literal, pairs):
    series = [{"item_key": f"query[{query}]", "value_text": query} for query in "ab"]
    series += [
        {"item_key": f"time[{query}]", "value_num": n}
        for n, query in enumerate("ab", 1)
    ]
    land_series(
        landing, *[{**fields, "applications": [APPLICATION]} for fields in series]
    )
    panel_df = panels.panel_by_application(spark, landing.source, literal=literal)
    assert_same_rows(
        panel_df, [("h", rank, *pair, 1) for rank, pair in enumerate(pairs, 1)]
    )


def test_ranks_ten_billion_pairs_without_materializing_cross_join(spark):
    series_df = spark.range(100_000).selectExpr("'h' AS host", "id")
    queries_df = series_df.selectExpr("host", "lpad(id, 5, '0') AS query")
    durations_df = series_df.selectExpr("host", "double(id) AS duration")
    expected = [("h", n + 1, f"{n:05d}", 99_999.0, 1) for n in range(50)]
    assert_same_rows(pair_with_every_duration(queries_df, durations_df, 50), expected)


def test_node_down_alert_fires_when_last_running_poll_leaves_window(spark, landing):
    state_by_clock = {
        0: "running",
        60: "stopped",
        299: "stopped",
        300: "stopped",
        360: "running",
    }
    node = {"host": "h", "cluster_json": '{"members": []}'}
    polls = [
        {**node, "clock": clock, "status_json": json.dumps({"state": state})}
        for clock, state in state_by_clock.items()
    ]
    landing.add("node_polls", polls)
    problems_df = alerts.alert_node_down(spark, landing.source)
    assert_same_rows(problems_df, [("h", 300, 360, "HIGH", "Operations-DBA")])


def test_suppression_is_transitive_and_scoped_to_host(spark):
    expected = [("h", "agent_unreachable", 0, 100), ("h", "node_down", 100, None)]
    expected += [("h", "members_changed", 100, 200), ("other", "node_down", 50, 60)]
    suppressed = [("h", "collector_broken", 0, 10), ("h", "node_down", 50, 60)]
    schema = "host string, rule string, start_clock bigint, end_clock bigint"
    problems_df = create_df(spark, schema, expected + suppressed)
    assert_same_rows(suppress_dependents(problems_df, CLUSTER_RULES), expected)


def test_invalid_threshold_direction_raises(spark, landing):
    landing.add("agent_samples")
    with pytest.raises(ValueError, match="'above' or 'below'"):
        alerts.threshold_breaches(spark, landing.source, {"load": ("over", 1)})


def test_counts_hot_lock_contention_without_materializing_pairs(spark, landing):
    lock = {"host": "h", "clock": 1, "locktype": "relation", "mode": "x", "relation": 7}
    lock_rows = [{**lock, "pid": pid, "granted": pid % 2 == 0} for pid in range(60_000)]
    landing.add("lock_snapshots", lock_rows)
    expected = [("h", "relation", None, 7, 30_000**2, 1, 30_000, 1)]
    assert_same_rows(locks.lock_hotspots(spark, landing.source), expected)
    assert locks.deadlock_groups(spark, landing.source).count() == 0


def test_differential_backup_expires_with_base_or_by_own_retention(spark, landing):
    backups = [
        (0, "diff"),
        (1, "full"),
        (2, "diff"),
        (3, "full"),
        (3, "diff"),
        (4, "diff"),
    ]
    base_event = {"scope": "c", "host": "h", "succeeded": True}
    landing.add(
        "cluster_events",
        [{**base_event, "clock": clock, "action": action} for clock, action in backups],
    )

    def get_retained_backups(**policy):
        retention_df = clusters.backup_retention(
            spark, landing.source, keep_full=1, **policy
        )
        return retention_df.where("status = 'kept'").select("clock", "backup_type")

    assert_same_rows(get_retained_backups(), backups[3:])
    assert_same_rows(
        get_retained_backups(keep_differential=1), [(3, "full"), (4, "diff")]
    )
