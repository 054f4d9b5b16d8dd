"""Tests for physical plan properties that affect scalability on a large cluster."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetlens.jobs import JOBS
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.timeframes import filter_recent
from fleetlens.plans import nodes
from fleetlens.sinks.history import read_samples

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "output" not in inspect.signature(job).parameters
]
WRITER_JOBS = [name for name in JOBS if name not in REPORT_JOBS]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def assert_plan_scales(plan: str) -> None:
    assert not re.search("CartesianProduct|Broadcast|EvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_broadcasts_global_windows_and_python_udfs(
    spark, awkward_fleet, fleet, name
):
    reads_exports = name in ("latest_mapped_values", "trigger_ancestors")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            JOBS[name](spark, fleet if reads_exports else awkward_fleet)
        )
    assert_plan_scales(plan)


def test_writers_avoid_cross_joins_broadcasts_global_windows_and_python_udfs(
    spark, fleet, monkeypatch
):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        write_plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), ThreadPoolExecutor(5) as pool:
        result_plans = list(
            pool.map(
                lambda name: get_physical_plan(JOBS[name](spark, fleet)), WRITER_JOBS
            )
        )
    assert len(write_plans) > len(WRITER_JOBS)
    for plan in write_plans + result_plans:
        assert_plan_scales(plan)


@pytest.mark.parametrize(
    "name",
    [
        "alert_node_down",
        "disk_graphs",
        "feed_rates",
        "feed_thinned",
        "leader_timeline",
        "node_availability",
        "statement_interval_load",
    ],
)
def test_ordered_scans_read_source_table_once(spark, awkward_fleet, name):
    assert get_final_plan(JOBS[name](spark, awkward_fleet)).count("FileScan") == 1


def test_alert_rule_prunes_unused_status_json_column(spark, awkward_fleet):
    assert "status_json" not in get_physical_plan(
        JOBS["alert_config_changed"](spark, awkward_fleet)
    )


def test_panels_push_down_filters_and_limit_dumps_before_shuffle(spark, awkward_fleet):
    plan = get_physical_plan(JOBS["panel_statements_by_cpu"](spark, awkward_fleet))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(clock", plan)
    assert re.search("WindowGroupLimit .* 1, Partial", plan)


def test_filter_recent_prunes_day_partitions(spark, awkward_fleet, output):
    nodes.collect_replica_status(spark, awkward_fleet, output)
    plan = get_physical_plan(
        filter_recent(read_samples(spark, output), 1_741_480_000, 600)
    )
    assert re.search(r"PartitionFilters: \[.*day#\d+ >= 2025-03-09", plan)


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000).alias("key")
    )
    facts_df = spark.range(0, 200_000, 1, 8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    counts_df = spark.range(2_000).groupBy((F.col("id") % 1_000).alias("key")).count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        result_df = (
            lookup_join(facts_df, counts_df, ["key"])
            .groupBy("key")
            .agg(F.max("value"), F.max("count"))
        )
        assert "skew=true" in get_final_plan(result_df)
