"""Synthetic test telemetry with ties, duplicates, nulls and deliberately malformed text.

The data is skewed: one host accounts for about half of all rows. Timestamps cluster around several
midnights so that every series crosses the jobs' time partition boundaries.
"""

import datetime
import itertools
import json
import random

MIDNIGHT = 1_741_478_400
DAY = 86_400
HOSTS = ["hot", "hot", "hot", "hot", "a", "b", "Ä", "stranger"]
STATEMENTS = [
    None,
    "",
    "\n",
    "BEGIN",
    "rollback",
    "set",
    "settle up",
    " select 1",
    "SELECT 'É'",
    "select 1",
    'With "x"\nAS y',
    "drop table t",
    "update 🚚",
]
BROKEN_JSON = [
    None,
    "",
    "<html>",
    '{"state": "running"',
    "{'state': 'x'}",
    "[]",
    "{}",
    "[{}] x",
]
KEYS = [
    "agent.ping",
    "pgsql.replication.lag",
    "pgsql.connections.percent",
    "vfs.percent_free",
]

EXPORT_V5_2 = """<export><version>5.2</version>
<templates><template><discovery_rules><discovery_rule><key>custom.vfs.discover_disks</key>
  <item_prototypes><item_prototype><key>old[{#DEVICENAME}]</key></item_prototype></item_prototypes>
</discovery_rule></discovery_rules></template></templates>
<triggers><trigger><name>y</name>
  <dependencies><dependency><name>outdated</name></dependency></dependencies></trigger></triggers>
<value_maps>
  <value_map><name>levels</name><mappings>
    <mapping><value>high</value><newvalue>not a number</newvalue></mapping>
    <mapping><value>9.0</value><newvalue>first</newvalue></mapping>
    <mapping><value>9</value><newvalue>second</newvalue></mapping></mappings></value_map>
  <value_map><name>emptied</name><mappings>
    <mapping><value>9</value><newvalue>outdated</newvalue></mapping></mappings></value_map>
</value_maps></export>"""

EXPORT_V5_4 = """<?xml version="1.0"?><!-- note --><export><version>5.4</version>
<templates><template><template> A &amp; B </template><items>
  <item/><item/>
  <item><name/><key>k[<![CDATA[<x>]]>]</key><delay>1.5m</delay><history>2w</history>
    <trends>0d</trends><preprocessing><step><type>TRIM</type></step></preprocessing>
    <triggers><trigger><name>x</name>
      <tags><tag><tag>Team</tag><value>no</value></tag><tag><tag>team</tag><value/></tag></tags>
      <dependencies><dependency><name>y</name></dependency><dependency><name>y</name></dependency>
      </dependencies></trigger></triggers></item></items>
  <discovery_rules><discovery_rule><key>custom.vfs.discover_disks</key><item_prototypes>
    <item_prototype><key>io[{#DEVICENAME}]</key><name>$1 {#DEVICENAME}</name></item_prototype>
    <item_prototype><key>io[{#DEVICENAME}]</key><name>same key again</name></item_prototype>
  </item_prototypes></discovery_rule><discovery_rule><key>other</key></discovery_rule>
  </discovery_rules>
  <valuemaps><valuemap><name>emptied</name></valuemap></valuemaps>
</template><template/></templates>
<triggers><trigger><name>y</name><dependencies><dependency><name>x</name></dependency>
  <dependency><name>nowhere</name></dependency></dependencies></trigger><trigger/></triggers>
</export>
<!-- end -->
"""


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every landing table, keyed by table name."""
    generators = {
        "session_snapshots": _generate_sessions,
        "lock_snapshots": _generate_locks,
        "statement_stats": _generate_statements,
        "disk_lines": _generate_disk_lines,
        "node_polls": _generate_polls,
        "agent_samples": _generate_samples,
        "item_history": _generate_history,
        "monitored_hosts": _hosts,
        "metric_items": _generate_items,
        "template_exports": _generate_exports,
        "log_lines": _generate_log_lines,
        "cluster_events": _generate_events,
    }
    return {
        table: generate(random.Random(seed)) for table, generate in generators.items()
    }


def _random_clock(rng: random.Random, max_offset_minutes: int = 45) -> int:
    offset_seconds = 60 * rng.randint(
        -max_offset_minutes, max_offset_minutes
    ) + rng.choice([0, 0, 0, 1, -1])
    return MIDNIGHT - DAY * rng.choice([0, 0, 0, 1, 20]) + offset_seconds


def _random_snapshot_keys(rng: random.Random, count: int) -> list[tuple[str, int]]:
    return sorted({(rng.choice(HOSTS), _random_clock(rng)) for _ in range(count)})


def _to_datetime(epoch_seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(epoch_seconds, datetime.UTC)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _maybe_malformed_json(rng: random.Random, document) -> str | None:
    text = json.dumps(document)
    return (
        rng.choice([*BROKEN_JSON, f"{text}]", f"{text},1"])
        if rng.random() < 0.12
        else text
    )


def _generate_sessions(rng: random.Random) -> list[dict]:
    states = [None, "idle", "active", "active", "Idle", "idle in transaction (aborted)"]
    rows = [
        {
            "host": host,
            "clock": clock,
            "pid": pid,
            "datname": rng.choice([None, "ledger", "Ledger"]),
            "usename": rng.choice([None, "app", "émile"]),
            "xact_start": rng.choice(
                [None, _to_datetime(MIDNIGHT - 18_000), _to_datetime(clock - 0.5)]
            ),
            "query_start": rng.choice(
                [None, _to_datetime(clock - 3), _to_datetime(clock + 0.000_25)]
            ),
            "wait_event_type": rng.choice([None, "IO", "Lock"]),
            "state": rng.choice(states),
            "query": rng.choice(STATEMENTS),
            "backend_type": rng.choice([None, "client backend"]),
        }
        for host, clock in _random_snapshot_keys(rng, 60)
        for pid in rng.sample(range(5, 15), rng.choice([1, 6, 9]))
    ]
    return _with_duplicates(rng, rows)


def _generate_locks(rng: random.Random) -> list[dict]:
    rows = [
        {
            "host": host,
            "clock": clock,
            "pid": rng.choice([None, *range(5, 15)]),
            "granted": rng.random() < 0.6,
            "locktype": "relation",
            "mode": rng.choice(["share", "exclusive"]),
            "relation": rng.choice([None, 1, 2]),
            "page": rng.choice([None, 1]),
        }
        for host, clock in _random_snapshot_keys(rng, 70)
        for _ in range(rng.choice([0, 8, 16]))
    ]
    return _with_duplicates(rng, rows)


def _generate_statements(rng: random.Random) -> list[dict]:
    exec_times = [0.0, -0.0, 0.5, 1.005, 1.5, 2.495, 2.5, 1e9 + 0.5]
    rows = [
        {
            "host": host,
            "clock": clock,
            "queryid": index // 2 - 3,
            "dbid": 1,
            "userid": index % 2,
            "query": rng.choice(STATEMENTS),
            "calls": rng.randint(0, 3),
            "rows": rng.randint(0, 9),
            **{
                f"{stat}_exec_time": rng.choice(exec_times)
                for stat in ("total", "min", "mean", "max")
            },
        }
        for host, clock in _random_snapshot_keys(rng, 30)
        for index in range(rng.choice([1, 5, 90]))
    ]
    return _with_duplicates(rng, rows)


def _generate_disk_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str | None:
        fields = [
            str(rng.randint(0, 5) * 100)
            for _ in range(rng.choice([10, 11, 11, 15, 17]))
        ]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(
                ["-1", "+1", "1.0", "1x", "9" * 19]
            )
        text = rng.choice([" ", "\t "]).join(fields)
        return rng.choice([None, "", *[f" {text}\n"] * 10])

    rows = [
        {"host": host, "clock": clock, "device": device, "line": make_line()}
        for host, clock in _random_snapshot_keys(rng, 150)
        for device in rng.sample(
            ["sda", "SR0", "zram0", f"day{clock // DAY}"], rng.randint(1, 3)
        )
    ]
    last_poll = {"host": "hot", "clock": MIDNIGHT + 3_000}
    rows += [
        {**last_poll, "device": device} for device in ("sda", "SR0", "sdz", "loop1")
    ]
    return _with_duplicates(rng, rows)


def _generate_polls(rng: random.Random) -> list[dict]:
    def make_member(name: str) -> dict:
        return {
            "name": name,
            "role": rng.choice(["leader", "replica", "sync_standby"]),
            "state": rng.choice(["running", "running", "stopped"]),
            "lag": rng.choice([0, 0, "0", "unknown", None, 1_048_576, 1_048_577]),
            "tags": rng.choice(
                [None, {}, {"nofailover": True}, {"nofailover": "true"}]
            ),
        }

    def make_poll(host: str, clock: int) -> dict:
        window_rng = random.Random(f"{host}{(clock + 200) // 700}")
        status = {
            "state": window_rng.choice(["running", "running", "stopped", "Running", 1]),
            "role": rng.choice(["master", None, 5]),
            "cluster_unlocked": rng.choice([True, False, "true", None]),
            "patroni": {
                "scope": window_rng.choice(["x", "x", "y", 3]),
                "version": window_rng.choice("112"),
            },
        }
        members = [
            make_member(name) for name in "pqr"[: rng.choice([3, 3, 3, 3, 3, 2])]
        ]
        probes = (
            [{"port_open": True}] * 3
            if window_rng.random() < 0.3
            else [{"port_open": None}]
        )
        return {
            "host": host,
            "clock": clock,
            "status_json": _maybe_malformed_json(rng, status),
            "cluster_json": _maybe_malformed_json(rng, {"members": members}),
            "config_json": _maybe_malformed_json(
                rng, {"synchronous_mode": window_rng.random() < 0.5}
            ),
            "probes": rng.choice([probes, probes, None]),
            "in_recovery": rng.choice([None, True, False]),
            "error": rng.choice([None] * 12 + ["", "it's\n🔌" * 90]),
        }

    return _with_duplicates(
        rng, [make_poll(*key) for key in _random_snapshot_keys(rng, 500)]
    )


def _generate_sample_values(rng: random.Random) -> dict:
    return {
        "value_num": rng.choice([None, -1.0, 9.0, 9.0, 9.0, 9.0, 9.0, 90.0, 301.0]),
        "value_text": rng.choice([None] * 8 + ["", "a\nunsynchronized\n"]),
    }


def _generate_samples(rng: random.Random) -> list[dict]:
    def make_sample(seq: int) -> dict:
        clock = _random_clock(rng)
        return {
            "seq": seq,
            "host": rng.choice(HOSTS),
            "item_key": rng.choice(
                [*KEYS, "agent.ping", "Agent.Ping", "timedatectl.output"]
            ),
            "clock": clock,
            "received": clock + rng.choice([-900, 0, 5, 5, 300, 600, 601]),
            **_generate_sample_values(rng),
        }

    return [make_sample(seq) for seq in range(-20, 1_800)]


def _hosts(rng: random.Random) -> list[dict]:
    metadata = [
        None,
        "env=a;env=",
        " env = x=y ; groups = b, a ,b,;",
        "groups;Env=1",
        "groups=a",
    ]
    return [
        {
            "hostid": hostid,
            "name": name,
            "ip": rng.choice([None, "$1"]),
            "metadata": text,
        }
        for hostid, (name, text) in enumerate(
            zip(["b", "silent", "hot", "a", "a"], metadata)
        )
    ]


def _generate_items(rng: random.Random) -> list[dict]:
    tag = {"tag": "Application", "value": "Postgres Stat Activity"}
    item_specs = [
        (key, "$1 on {HOST.NAME}") for key in [*KEYS, KEYS[0], "timedatectl.output"]
    ]
    item_specs += [
        (view, f"PostgreSQL: pg_stat_{view} dump")
        for view in ("activity", "statements")
    ]
    item_specs += [("io[sda]", "$1 sda"), ("io[SR0]", "an outdated name")]
    item_specs += [
        (f"{base_key}{key_params}", rng.choice("mnopqr"))
        for base_key in ("query", "duration", "other")
        for key_params in ("", "[]", "[{HOST.IP},[1]]")
    ]
    return [
        {
            "itemid": itemid,
            "hostid": hostid,
            "name": name,
            "item_key": key,
            "value_type": rng.choice(["FLOAT", "UNSIGNED", "TEXT", "LOG"]),
            "history_seconds": rng.choice([None, 600, DAY]),
            "value_map": rng.choice([None, "levels", "levels", "emptied", "undefined"]),
            "keep_trends": rng.random() < 0.7,
            "tags": rng.choice(
                [None, [tag, tag], [None, tag, {**tag, "value": "Database"}]]
            ),
            "applications": rng.choice([None, [None, tag["value"]], [tag["value"]]]),
        }
        for itemid, (hostid, (key, name)) in enumerate(
            itertools.product(range(6), item_specs)
        )
    ]


def _generate_dump(rng: random.Random) -> str | None:
    numeric_fields = "calls duration _min _avg _max _rows _time _cpu avg_calls rows_ret percentage_cpu"
    start_times = [
        None,
        "soon",
        "2025-03-09T03:00:00.25+03:00",
        "2025-02-30T00:00:00+00:00",
    ]
    records = [
        {
            "query": rng.choice([*STATEMENTS, 7]),
            "datname": rng.choice([None, "", "Old_Ledger", "ledger"]),
            "query_start": rng.choice(start_times),
            **{
                name: rng.choice([None, "3", True, 1, 2, 3, 4])
                for name in numeric_fields.split()
            },
        }
        for _ in range(rng.choice([0, 10, 80]))
    ]
    return _maybe_malformed_json(rng, [*records, None, 1])


def _generate_history(rng: random.Random) -> list[dict]:
    rows = []
    for item in [*_generate_items(rng), {"itemid": -1, "name": ""}]:
        is_dump = item["name"].endswith("dump")
        for _ in range(6 if is_dump else 70):
            values = (
                {"value_text": _generate_dump(rng)}
                if is_dump
                else _generate_sample_values(rng)
            )
            if item["itemid"] % 2 and not is_dump:
                values["value_num"] = rng.choice([8.0, 30.0])
            rows.append(
                {"itemid": item["itemid"], "clock": _random_clock(rng, 9), **values}
            )
        # Baseline gauge samples that predate the feed: too few, just enough, or zero variance.
        baseline_values = rng.choice([[9.0], [8.0, 10.0], [0.0, 90.0]])
        for hour in range(0 if is_dump else rng.choice([19, 20, 25])):
            clock = MIDNIGHT - 25 * DAY + 3_600 * hour
            rows.append(
                {
                    "itemid": item["itemid"],
                    "clock": clock,
                    "value_num": rng.choice(baseline_values),
                }
            )
    rng.shuffle(rows)
    return [{"seq": 3 * index - 50, **row} for index, row in enumerate(rows)]


def _generate_exports(_: random.Random) -> list[dict]:
    malformed = [None, "", EXPORT_V5_4[:400], f"{EXPORT_V5_2}junk", EXPORT_V5_2 * 2]
    texts = [EXPORT_V5_2, EXPORT_V5_4, "<a b='c'/>", *malformed]
    return [
        {"export_id": n, "file_name": "f", "xml_text": text}
        for n, text in enumerate(texts)
    ]


def _generate_log_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str | None:
        timestamp = rng.choice(
            [f"{_to_datetime(_random_clock(rng)):%Y-%m-%d %H:%M:%S}"] * 9
            + ["2025-02-30 00:00:00"]
        )
        level = rng.choice(["LOG", "LOG", "ERROR", "PANIC", "log"])
        app = rng.choice(["", "a b,c", "x,user=y z"])
        user = rng.choice(["", "émile"])
        statement = "statement: SELECT 'a''b', 1.5 AS t1 FATAL: b"
        message = rng.choice(
            ["", "00000: duration: 5000 ms $1\\", "duration: 4999.9 ms", statement]
        )
        session = f"app={app},user={user},db={user},client=[local]"
        return rng.choice(
            [
                f"[postgres] {timestamp} UTC [12]: [3-1] {session} {level}:  {message}",
                f"[postgres] {timestamp} UTC 67cc.4c4 {user} {level}:  {message}",
                f"[patroni] {timestamp},045 {level}: {message}",
                rng.choice(
                    [None, "", "\tmore", f"[postgres] {timestamp} {level}: cut"]
                ),
            ]
        )

    line_keys = {
        (rng.choice(HOSTS), rng.choice("fg"), rng.randrange(900_000))
        for _ in range(600)
    }
    rows = [
        {"host": host, "file": file, "line_no": line_no, "line": make_line()}
        for host, file, line_no in sorted(line_keys)
    ]
    return _with_duplicates(rng, rows)


def _generate_events(rng: random.Random) -> list[dict]:
    def make_event(event_id: int) -> dict:
        action = rng.choice(
            ["on_start", "on_stop", "on_role_change", "on_reload", "full", "diff"]
        )
        nightly_clock = (
            MIDNIGHT
            - DAY * rng.randrange(22)
            + rng.choice([3_599, 3_600, 7_199, 7_200])
        )
        return {
            "event_id": event_id,
            "scope": rng.choice(["big"] * 8 + ["small", "", None]),
            "host": rng.choice(HOSTS),
            "clock": rng.choice([nightly_clock, _random_clock(rng, 12)]),
            "action": action,
            "role": rng.choice(["master", "master", "replica", "Master", None]),
            "succeeded": rng.choice([True, True, False, None]),
        }

    return [make_event(event_id) for event_id in range(900)]
