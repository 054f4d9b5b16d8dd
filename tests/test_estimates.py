"""Tests comparing sketch estimates and workload clusters with exact results."""

import datetime
import math
import random
from collections import defaultdict

import pytest

from fleetlens.plans import sessions
from fleetlens.plans.sessions import profiles, workloads
from fleetlens.sinks.versioned import VersionedTable
from tests.support import assert_same_rows, connect_duckdb, create_df

SHARES_SCHEMA = (
    f"host string, {', '.join(f'{name} double' for name in workloads.SHARE_COLUMNS)}"
)


def test_percentile_rank_error_is_within_tolerance(spark):
    count, clock = 60_000, 100_000
    rows = [
        {
            **{"host": f"h{pid % 7}", "clock": clock, "pid": pid, "state": "active"},
            "query_start": datetime.datetime.fromtimestamp(clock - pid, datetime.UTC),
        }
        for pid in random.Random(1).sample(range(1, count + 1), count)
    ]
    ignored_rows = [
        {**rows[0], "pid": 0, "query_start": None},
        {**rows[0], "pid": -1, "state": "idle"},
    ]
    snapshots_df = create_df(
        spark, "session_snapshots", rows + rows[:5_000] + ignored_rows
    )
    [result] = profiles.estimate_runtimes(snapshots_df).collect()
    assert (result.observations, result.max_runtime) == (count, count)
    for estimate, quantile in (
        (result.p50, 0.5),
        (result.p95, 0.95),
        (result.p99, 0.99),
    ):
        assert (
            estimate.is_integer() and abs(estimate - quantile * count) <= 0.001 * count
        )


def test_small_group_percentiles_are_within_one_rank(spark, fleet):
    cursor = connect_duckdb(fleet).execute("""
        SELECT datname, make_timestamp(clock * 1000000)::DATE,
               list_sort(list((clock * 1000000 - epoch_us(query_start)) / 1e6))
        FROM (SELECT DISTINCT * FROM session_snapshots)
        WHERE state = 'active' AND query_start IS NOT NULL
        GROUP BY ALL
    """)
    runtimes = {(datname, day): values for datname, day, values in cursor.fetchall()}
    results = sessions.runtime_percentiles(spark, fleet).collect()
    assert len(results) == len(runtimes)
    for result in results:
        values = runtimes[result.datname, result.day]
        assert (result.observations, result.max_runtime) == (len(values), values[-1])
        for estimate, quantile in (
            (result.p50, 0.5),
            (result.p95, 0.95),
            (result.p99, 0.99),
        ):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 1 + 0.001 * len(values)


@pytest.mark.parametrize("tables", ["awkward_fleet", "fleet"])
def test_distinct_counts_are_within_five_percent_at_every_rollup_level(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    cursor = connect_duckdb(source).execute("""
        SELECT host, make_timestamp(clock * 1000000)::DATE AS day, count(*), count(DISTINCT query)
        FROM (SELECT DISTINCT * FROM session_snapshots WHERE query <> '')
        GROUP BY ROLLUP (day, host)
    """)
    expected = {row[:3]: row[3] for row in cursor.fetchall()}
    estimates = sessions.distinct_statement_counts(spark, source).collect()
    assert {row[:3]: row[3] for row in estimates} == pytest.approx(expected, rel=0.05)


def test_high_cardinality_queries_are_counted_once_across_hosts(spark):
    rows = [
        {"host": host, "clock": 1, "pid": pid, "query": f"select {pid}"}
        for host in "ab"
        for pid in range(50_000)
    ]
    counts_df = profiles.estimate_distinct_statements(
        create_df(spark, "session_snapshots", rows)
    )
    estimates = [row.distinct_queries for row in counts_df.collect()]
    assert estimates == pytest.approx([50_000] * 4, rel=0.05)


def test_existing_and_new_hosts_are_assigned_to_nearest_centroid(spark, fleet, output):
    result_df = sessions.host_workload_clusters(spark, fleet, output)
    cursor = connect_duckdb(fleet).execute("""
        SELECT host, avg((state = 'active')::INT), avg((state = 'idle')::INT),
               avg((state LIKE 'idle in transaction%')::INT),
               avg((wait_event_type IS NOT DISTINCT FROM 'Lock')::INT)
        FROM (SELECT DISTINCT * FROM session_snapshots WHERE state IS NOT NULL)
        GROUP BY host
    """)
    assert_same_rows(result_df.drop("cluster_id"), cursor.fetchall())
    hosts = result_df.collect()
    points_by_cluster = defaultdict(list)
    for host in hosts:
        points_by_cluster[host.cluster_id].append(host[1:5])
    means = {
        n: [sum(axis) / len(axis) for axis in zip(*points)]
        for n, points in points_by_cluster.items()
    }
    assert sorted(means) == [0, 1, 2, 3]
    for host in hosts:
        assert host.cluster_id == min(
            means, key=lambda n: math.dist(means[n], host[1:5])
        )
    centroids_df = VersionedTable(spark, f"{output}/workload_centres").read()
    assigned_df = workloads.assign_clusters(
        create_df(spark, SHARES_SCHEMA, [("new", *means[2])]), centroids_df
    )
    assert assigned_df.first().cluster_id == 2


def test_held_out_hosts_are_clustered_by_true_label(spark):
    rng = random.Random(2)

    def make_host_row(label):
        return (
            str(label),
            *[0.7 * (axis == label) + 0.2 * rng.random() for axis in range(4)],
        )

    train_df, test_df = [
        create_df(spark, SHARES_SCHEMA, [make_host_row(n % 4) for n in range(80)])
        for _ in range(2)
    ]
    centroids_df = workloads.fit_centroids(train_df, 4)
    assignments = set(
        workloads.assign_clusters(test_df, centroids_df)
        .select("host", "cluster_id")
        .collect()
    )
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 4
    assert (
        centroids_df.collect()
        == workloads.fit_centroids(train_df.repartition(7), 4).collect()
    )


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_cluster_count_is_capped_by_distinct_workloads(spark, kinds):
    shares_df = create_df(
        spark,
        SHARES_SCHEMA,
        [(f"h{n}", n / 2, 0.0, 0.0, 0.0) for n in range(kinds)] * 3,
    )
    assigned_df = workloads.assign_clusters(
        shares_df, workloads.fit_centroids(shares_df, 4)
    )
    assert {row.cluster_id for row in assigned_df.collect()} == set(range(kinds))
