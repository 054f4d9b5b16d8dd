"""Backup, leadership and readiness tests with hand-computed results. All rows are synthetic."""

import json

from fleetlens.functions.clocks import DAY, HOUR
from fleetlens.plans import clusters, logs, nodes
from tests.support import assert_same_rows

SUNDAY = 3 * DAY


def land_events(landing, *events):
    columns = ("host", "clock", "action", "role", "succeeded")
    rows = [
        {"event_id": n, "scope": "c", **dict(zip(columns, event))}
        for n, event in enumerate(events)
    ]
    landing.add("cluster_events", rows)


def make_poll(host, clock, members=(), version="1", **config):
    status = {
        "state": "running",
        "role": "master",
        "patroni": {"scope": "c", "version": version},
    }
    responses = {
        "status": status,
        "cluster": {"members": list(members)},
        "config": config,
    }
    return {
        "host": host,
        "clock": clock,
        **{
            f"{endpoint}_json": json.dumps(responses[endpoint])
            for endpoint in responses
        },
    }


def make_member(name, role="replica", lag=0, state="running", **tags):
    return {"name": name, "role": role, "lag": lag, "state": state, "tags": tags}


def test_backup_compliance_and_gaps(spark, landing):
    land_events(
        landing,
        ("a", SUNDAY + HOUR, "full", None, True),
        ("a", SUNDAY + DAY + HOUR + 5, "full", None, True),
        ("a", SUNDAY + 2 * DAY + HOUR, "diff", None, False),
        ("a", SUNDAY + 3 * DAY + 2 * HOUR, "diff", None, True),
    )
    compliance_rows = (
        clusters.backup_compliance(spark, landing.source).orderBy("day").collect()
    )
    assert [row[2:] for row in compliance_rows] == [
        ("full", 1, "ok"),
        ("diff", 1, "fallback"),
        ("diff", 1, "failed"),
        ("diff", 0, "missed"),
    ]
    expected_gap = ("c", SUNDAY + 2 * DAY + 2 * HOUR + 5, SUNDAY + 3 * DAY + 2 * HOUR)
    assert_same_rows(clusters.backup_gaps(spark, landing.source), [expected_gap])


def test_leaderless_periods_and_failover_audit(spark, landing):
    land_events(
        landing,
        ("a", 0, "on_start", "master"),
        ("a", 990, "on_stop", "master"),
        ("b", 1000, "on_role_change", "master"),
        ("b", 2000, "on_stop", "master"),
        ("b", 2030, "on_role_change", "master"),
        ("a", 5000, "on_role_change", "master"),
    )
    assert_same_rows(
        clusters.leaderless_periods(spark, landing.source),
        [("c", 990, 1000), ("c", 2000, 2030)],
    )
    polls = [
        make_poll("x", 400, [make_member("b", "sync_standby", 7)]),
        make_poll("y", 400, [make_member("b", lag=8)]),
        make_poll("x", 1000, [make_member("b", lag=9)]),
        make_poll("x", 2029, [make_member("b", lag="unknown")]),
        make_poll("x", 4399, [make_member("a")]),
    ]
    landing.add("node_polls", polls)
    assert_same_rows(
        clusters.failover_audit(spark, landing.source),
        [
            ("c", "b", 1000, "a", 10, 400, 7, True, "eligible"),
            ("c", "b", 2030, "a", 1040, 2029, None, False, "ineligible"),
            ("c", "a", 5000, "b", None, None, None, None, "unobserved"),
        ],
    )


def test_counts_errors_within_five_minutes_of_promotion(spark, landing):
    land_events(
        landing, ("a", 0, "on_start", "replica"), ("b", 600, "on_role_change", "master")
    )
    log_entries = [
        ("a", "04:59", "ERROR"),
        ("a", "05:00", "FATAL"),
        ("b", "15:00", "ERROR"),
    ]
    log_entries += [("b", "10:00", "INFO"), ("elsewhere", "10:00", "ERROR")]
    rows = [
        {
            "host": host,
            "file": "f",
            "line_no": n,
            "line": f"[patroni] 1970-01-01 00:{time},000 {level}: x",
        }
        for n, (host, time, level) in enumerate(log_entries)
    ]
    landing.add("log_lines", rows * 2)
    assert_same_rows(
        logs.failover_log_errors(spark, landing.source), [("c", "b", 600, 2, 2, 300)]
    )


def test_failover_candidates_and_config_drift(spark, landing):
    members = [
        make_member("at limit", lag=1_048_576),
        make_member("behind", lag=1_048_577),
        make_member("sync", "sync_standby", 5),
        make_member("tagged", nofailover=True),
        make_member("stopped", state="stopped"),
    ]
    polls = [
        make_poll("a", 10, members),
        make_poll("b", 20, members, synchronous_mode=True),
    ]
    polls += [
        make_poll("a", 300, version="0"),
        make_poll("a", 310),
        make_poll("b", 320),
    ]
    landing.add("node_polls", polls)
    assert_same_rows(
        nodes.failover_candidates(spark, landing.source).select(
            "host", "pos", "candidate"
        ),
        [("a", 1, "sync"), ("a", 2, "at limit"), ("b", 1, "sync")],
    )
    assert_same_rows(nodes.config_drift(spark, landing.source), [("c", 0, 2, 2, 1)])


def test_poll_without_sync_standby_takes_precedence_at_same_timestamp(spark, landing):
    running = [make_member("s", "sync_standby")]
    stopped = [make_member("s", "sync_standby", state="stopped")]
    poll_args = [
        ("a", 1, running),
        ("a", 2, []),
        ("b", 2, running),
        ("a", DAY, stopped),
        ("b", 2 * DAY, running),
    ]
    poll_args.append(("a", 3 * DAY, []))
    landing.add(
        "node_polls",
        [make_poll(*args, synchronous_mode=True) for args in poll_args] * 2,
    )
    expected = [("c", 2, 2 * DAY, 2), ("c", 3 * DAY, None, 1)]
    assert_same_rows(nodes.sync_standby_gaps(spark, landing.source), expected)


def test_statements_differing_only_in_values_normalize_to_same_shape(spark, landing):
    log_prefix = "[postgres] 1970-01-01 00:00:01 UTC [1]: [1-1] app=a,user=u,db=d,client=c LOG:  "
    lines = [
        f"{log_prefix}statement: SELECT t1.É FROM t1 WHERE x IN (1.5e3,",
        "\t$2, 'it''s') ",
    ]
    lines.append(f"{log_prefix}00000: statement: select t1.É from t1 where x in (7)")
    rows = [
        {"host": "h", "file": "f", "line_no": n, "line": line}
        for n, line in enumerate(lines)
    ]
    landing.add("log_lines", rows)
    shapes_df = logs.logged_statement_shapes(spark, landing.source).select(
        "shape", "executions"
    )
    assert_same_rows(shapes_df, [("select t1.É from t1 where x in (?)", 2)])


def test_duplicate_json_keys_are_parsed_with_default_spark_config(spark, landing):
    landing.add(
        "node_polls",
        [{**make_poll("h", 1), "status_json": '{"state":"running","x":1,"x":2}'}],
    )
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert (
        nodes.collect_node_health(spark, landing.source).first().monitoring_state == 1
    )
