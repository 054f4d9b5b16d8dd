"""Tests that streaming results are unaffected by micro-batch boundaries, stops and restarts."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from fleetlens import streaming
from fleetlens.jobs import JOBS
from fleetlens.streaming.carry import BatchStateTable
from fleetlens.streaming.runner import TriggerConfig, StreamJob
from tests.awkward_fleet import generate_edge_case_tables
from tests.support import assert_same_rows, create_df, run_reference_sql

TABLES = generate_edge_case_tables(seed=13)
RUN_TO_END = TriggerConfig(until="end")


def split_into_batches(table, sort_key, num_batches):
    rows = sorted(TABLES[table], key=sort_key)
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


@pytest.fixture
def run(spark, landing, output, tmp_path):
    def run_job(name, trigger_config=TriggerConfig()):
        return JOBS[name](
            spark, landing.source, output, str(tmp_path / "progress"), trigger_config
        )

    return run_job


@contextmanager
def dying_before_commit():
    """Fail a stream between writing and committing a batch, so the batch is replayed on restart."""
    original_for_each_batch = StreamJob.for_each_batch

    def failing_for_each_batch(job, stream_df, process_batch, mode="append"):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        original_for_each_batch(job, stream_df, process_then_fail, mode)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "for_each_batch", failing_for_each_batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            yield


def sample(seq, host, clock, delay=0):
    series_key = {"host": host, "item_key": "agent.ping"}
    return {
        "seq": seq,
        **series_key,
        "clock": clock,
        "received": clock + delay,
        "value_num": 1.0,
    }


def test_ingest_counts_late_samples_and_tolerates_clock_skew(
    spark, landing, output, run
):
    landing.add(
        "agent_samples", [sample(1, "a", 0), sample(2, "fast", 90_000, delay=-89_000)]
    )
    run("stream_ingest")
    landing.add(
        "agent_samples",
        [sample(3, "a", 400, delay=600), sample(4, "a", 399, delay=601)],
    )
    assert_same_rows(run("stream_ingest", RUN_TO_END).select("seq"), [(1,), (2,), (3,)])
    late_df = spark.read.parquet(f"{output}/late_samples").select(
        "host", "clock", "late"
    )
    assert_same_rows(late_df, [("a", 1000, 1)])
    with pytest.raises(ValueError, match="has ended"):
        run("stream_ingest")


def test_data_gap_is_reported_while_still_open(landing, run):
    steady_samples = [
        sample(clock, "steady", clock) for clock in range(100, 2_200, 500)
    ]
    landing.add("agent_samples", [sample(1, "quiet", 100), *steady_samples])
    assert_same_rows(run("stream_silence"), [("quiet", "agent.ping", 700, None)])
    landing.add("agent_samples", [sample(9_000, "quiet", 2_200)])
    assert_same_rows(
        run("stream_silence", RUN_TO_END), [("quiet", "agent.ping", 700, 2_200)]
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_alerts", "node_polls"), ("stream_disk_performance", "disk_lines")],
)
def test_poll_streams_handle_out_of_order_data_and_crash(landing, run, name, table):
    delays = itertools.cycle([0, 600, 250])
    first_batch, second_batch, third_batch = split_into_batches(
        table, lambda row: row["clock"] + next(delays), 3
    )
    landing.add(table, first_batch)
    run(name)
    landing.add(table, second_batch)
    with dying_before_commit():
        run(name)
    landing.add(table, third_batch)
    assert_same_rows(run(name, RUN_TO_END), run_reference_sql(name, landing.source))


def test_cluster_alert_stream_handles_crash_and_late_arriving_host(landing, run):
    landing.add("monitored_hosts", TABLES["monitored_hosts"])

    def land_batch(batch_index, hosts_without_samples=()):
        for table in ("node_polls", "agent_samples"):
            rows = split_into_batches(table, lambda row: row["clock"], 3)[batch_index]
            excluded_hosts = hosts_without_samples if table == "agent_samples" else ()
            landing.add(
                table, [row for row in rows if row["host"] not in excluded_hosts]
            )

    land_batch(0, hosts_without_samples=["hot"])
    open_problems_df = run("stream_cluster_alerts").where(
        "host = 'hot' AND end_clock IS NULL"
    )
    assert [row.rule for row in open_problems_df.collect()] == ["agent_unreachable"]
    land_batch(1)
    with dying_before_commit():
        run("stream_cluster_alerts")
    land_batch(2)
    problems_df = run("stream_cluster_alerts", RUN_TO_END)
    assert_same_rows(problems_df, run_reference_sql("cluster_alerts", landing.source))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_alerts", "node_polls"),
        ("stream_cluster_alerts", "node_polls"),
        ("stream_disk_performance", "disk_lines"),
    ],
)
def test_clock_skew_on_one_host_does_not_mark_other_hosts_late(
    landing, run, name, table
):
    landing.add("monitored_hosts", TABLES["monitored_hosts"])
    for batch in split_into_batches(
        "agent_samples", lambda row: (row["received"], row["seq"]), 3
    ):
        landing.add("agent_samples", batch)
    first_batch, *remaining_batches = split_into_batches(
        table, lambda row: row["clock"], 3
    )
    skewed_clock = remaining_batches[-1][-1]["clock"] + 7_200
    poll_key = first_batch[-1]["host"], first_batch[-1]["clock"]
    poll_rows = [row for row in first_batch if (row["host"], row["clock"]) == poll_key]
    landing.add(
        table,
        first_batch
        + [{**row, "host": "fast", "clock": skewed_clock} for row in poll_rows],
    )
    for batch in remaining_batches:
        landing.add(table, batch)
    assert_same_rows(
        run(name, TriggerConfig("end", files_per_batch=1)),
        run_reference_sql(name, landing.source),
    )


def test_late_and_malformed_disk_lines_are_written_to_separate_tables(
    spark, landing, output, run
):
    def make_disk_line(clock, text="5 " * 11):
        return {"host": "h", "clock": clock, "device": "sda", "line": text}

    landing.add("disk_lines", [make_disk_line(100), make_disk_line(1_000)])
    run("stream_disk_performance")
    landing.add(
        "disk_lines",
        [make_disk_line(99), make_disk_line(101), make_disk_line(1_001, "no numbers")],
    )
    stored_df = run("stream_disk_performance", RUN_TO_END)
    assert_same_rows(stored_df.select("clock").distinct(), [(100,), (101,), (1_000,)])
    for table, clock in (("late_disk_counters", 99), ("disk_line_quarantine", 1_001)):
        assert_same_rows(
            spark.read.parquet(f"{output}/{table}").select("clock"), [(clock,)]
        )
    backfilled_df = JOBS["disk_performance"](spark, landing.source, output)
    assert_same_rows(
        backfilled_df, run_reference_sql("disk_performance", landing.source)
    )


def test_report_stream_buffers_early_locks_and_tolerates_redelivery(landing, run):
    snapshot_key = {"host": "h", "clock": 100}
    sessions = [{**snapshot_key, "pid": pid} for pid in (1, 2)]
    lock = {**snapshot_key, "locktype": "relation", "mode": "x"}
    landing.add("statement_stats")
    landing.add("session_snapshots")
    landing.add(
        "lock_snapshots", [{**lock, "pid": pid, "granted": pid == 1} for pid in (1, 2)]
    )
    assert run("stream_reports").count() == 0
    landing.add("session_snapshots", sessions)
    initial_reports = run("stream_reports").collect()
    assert [row.entries for row in initial_reports if "locked" in row.item_key] == [1]
    landing.add("session_snapshots", sessions)
    assert_same_rows(run("stream_reports"), initial_reports)


def test_rate_limited_stream_joins_sessions_to_their_locks(landing, run):
    lock_rows = [
        {
            "host": "h",
            "clock": clock,
            "pid": pid,
            "granted": pid == 1,
            "locktype": "r",
            "mode": "x",
        }
        for clock in (100, 200)
        for pid in (1, 2)
    ]
    landing.add("statement_stats")
    for locks, sessions in (
        (lock_rows[:2], lock_rows[2:]),
        (lock_rows[2:], lock_rows[:2]),
    ):
        landing.add("lock_snapshots", locks)
        landing.add("session_snapshots", sessions)
    locked_df = run("stream_reports", TriggerConfig(files_per_batch=1)).where(
        "item_key LIKE '%locked[]'"
    )
    assert_same_rows(locked_df.select("clock", "entries"), [(100, 1), (200, 1)])


def test_running_stream_processes_new_files_until_stopped(spark, landing, run):
    landing.add("agent_samples", [sample(1, "a", 100)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run, "stream_latest", TriggerConfig("stopped"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            landing.add("agent_samples", [sample(2, "a", 200), sample(3, "a", 50)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result().select("clock", "seq"), [(200, 2)])


def test_empty_stream_returns_empty_table(spark, landing):
    landing.add("agent_samples")
    assert streaming.stream_latest(spark, landing.source).count() == 0


def test_batch_state_cleanup_deletes_only_versions_from_current_run(spark, tmp_path):
    BatchStateTable(spark, str(tmp_path)).save(create_df(spark, "batch int", [(0,)]), 0)
    state_table = BatchStateTable(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        state_table.save(create_df(spark, "batch int", [(batch_id,)]), batch_id)
    assert sorted(int(folder.name[:10]) for folder in tmp_path.iterdir()) == [0, 2, 3]
    assert state_table.before(3).first().batch == 2
