"""Tests comparing the generic operators with hand-computed and pure Python reference results."""

import itertools
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY
from fleetlens.operators import graphs, intervals, ordered, series
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.packing import entry_schema, pack_json, unpack_json
from fleetlens.operators.timeframes import filter_recent
from tests.support import assert_same_rows, create_df

POINTS_SCHEMA = "key string, clock bigint, value bigint"
PERIODS_SCHEMA = "key string, name string, start_clock bigint, end_clock bigint"


def random_series(seed, values, keys="ab", rows_per_key=150):
    rng = random.Random(seed)
    return [
        (key, clock, rng.choice(values))
        for key in keys
        for clock in sorted(rng.sample(range(-200, 400), rows_per_key))
    ]


def random_periods(seed):
    rng = random.Random(seed)
    start_rows = [
        (rng.choice("ab"), f"p{index}", rng.randrange(-40, 200)) for index in range(60)
    ]
    return [
        (*row, rng.choice([None, *range(row[2] + 1, row[2] + 30)]))
        for row in start_rows
    ]


def period_contains(period, clock):
    return period[2] <= clock and (period[3] is None or clock < period[3])


@pytest.mark.parametrize("span", [1, 25, DAY])
@pytest.mark.parametrize("scan", [ordered.look_back, ordered.look_ahead])
def test_ordered_scans_are_independent_of_bucket_size(spark, scan, span):
    rows = random_series(1, [None] * 12 + [1, 5, 9], keys=["a", None])
    expected, seen_by_key = [], defaultdict(list)
    for key, clock, value in rows if scan is ordered.look_back else reversed(rows):
        seen = seen_by_key[key]
        results = (seen[-1], max(seen), sum(seen)) if seen else (None, None, None)
        expected.append((key, clock, value, *results))
        seen += [] if value is None else [value]
    aggregates = {
        f.__name__: f("value")
        for f in (ordered.nearest, ordered.greatest, ordered.total)
    }
    assert_same_rows(
        scan(create_df(spark, POINTS_SCHEMA, rows), ["key"], span=span, **aggregates),
        expected,
    )


def test_as_of_join_includes_equal_timestamps_and_preserves_nulls(spark):
    left_df = create_df(
        spark, POINTS_SCHEMA, [("a", 5), ("a", 10), ("a", 9 * DAY), ("b", 50)]
    ).drop("value")
    right_df = create_df(
        spark,
        POINTS_SCHEMA,
        [("a", 10, 1), ("a", 20, 2), ("b", 10, 3), ("b", 20, None)],
    )
    expected = [("a", 5, None), ("a", 10, 1), ("a", 9 * DAY, 2), ("b", 50, None)]
    assert_same_rows(ordered.join_as_of(left_df, right_df, ["key"]), expected)


def test_counter_reset_emits_no_rate_and_sets_new_baseline(spark):
    counters = [("a", 0, 100), ("a", 120, 340), ("a", 240, 10), ("a", 360, 130)]
    rates_df = series.counter_to_rate(
        create_df(spark, POINTS_SCHEMA, counters), ["key"], "value"
    )
    assert_same_rows(rates_df, [("a", 120, 2.0), ("a", 360, 1.0)])


def test_rolling_windows_span_day_boundaries(spark):
    rows = random_series(2, range(1_000))
    expected = [
        (
            key,
            now,
            value,
            max(v for k, clock, v in rows if k == key and now - 30 < clock <= now),
        )
        for key, now, value in rows
    ]
    rolling_max_df = series.with_rolling_aggregates(
        create_df(spark, POINTS_SCHEMA, rows), ["key"], "value", peak=(F.max, 30)
    )
    assert_same_rows(rolling_max_df, expected)


def test_gap_equal_to_threshold_is_not_reported(spark):
    samples_df = create_df(
        spark, POINTS_SCHEMA, [("a", clock, 1) for clock in (0, 600, 600, 1300)]
    )
    assert_same_rows(
        series.find_gaps(samples_df, ["key"], 600, 1900), [("a", 1200, 1300)]
    )
    later_gaps_df = series.find_gaps(samples_df, ["key"], 600, 1901)
    assert_same_rows(later_gaps_df, [("a", 1200, 1300), ("a", 1900, None)])


def test_filter_recent_excludes_window_start_and_future_rows(spark):
    samples_df = create_df(spark, "clock bigint", [(400,), (401,), (1000,), (1001,)])
    assert_same_rows(filter_recent(samples_df, 1000, 600), [(401,), (1000,)])


@pytest.mark.parametrize("span", [1, 9, 40, DAY])
def test_flag_to_periods_is_independent_of_bucket_size(spark, span):
    rows = random_series(5, [True, True, False])
    transitions = [
        next(run) for _, run in itertools.groupby(rows, lambda row: (row[0], row[2]))
    ]
    expected = [
        (key, clock, next_row[1] if next_row[0] == key else None)
        for (key, clock, flag), next_row in itertools.pairwise([*transitions, (None,)])
        if flag
    ]
    flags_df = create_df(spark, "key string, clock bigint, flag boolean", rows)
    assert_same_rows(
        intervals.flag_to_periods(flags_df, ["key"], "flag", span=span), expected
    )


def test_count_overlaps_matches_brute_force(spark):
    periods = random_periods(6)

    def overlaps(left, right):
        return left[0] == right[0] and (
            period_contains(left, right[2]) or period_contains(right, left[2])
        )

    expected = [
        (*period, sum(overlaps(period, other) for other in periods) - 1)
        for period in periods
    ]
    assert_same_rows(
        intervals.count_overlaps(create_df(spark, PERIODS_SCHEMA, periods), ["key"]),
        expected,
    )


@pytest.mark.parametrize("within", [(-7, 120), (0, 250), (30, 30)])
def test_covering_periods_matches_brute_force(spark, within):
    periods = random_periods(7)
    points = list(itertools.product("ab", range(within[0], within[1] + 1)))
    expected = [
        (key, clock, len(names), min(names))
        for key, clock in points
        if (
            names := [
                period[1]
                for period in periods
                if period[0] == key and period_contains(period, clock)
            ]
        )
    ]
    result_df = intervals.covering_periods(
        create_df(spark, POINTS_SCHEMA, points),
        create_df(spark, PERIODS_SCHEMA, periods),
        ["key"],
        "name",
        within,
    )
    assert_same_rows(result_df, expected)


def test_lookup_join_is_null_safe(spark):
    df = create_df(spark, "key string, value int", [("a", 1), (None, 2), ("b", 3)])
    lookup_df = create_df(
        spark, "key string, label string", [("a", None), (None, "none")]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [("a", 1, None), (None, 2, "none")]
    )
    assert_same_rows(lookup_join(df, lookup_df, ["key"], "left_anti"), [("b", 3)])


def test_pack_json_round_trips_and_emits_empty_array_for_empty_snapshots(spark):
    rows = [("h", 1, 2, None, 0.1), ("h", 1, 1, 'é "\\\n\x00🚚', 1e300)]
    report_df = create_df(
        spark, "host string, clock bigint, pos int, text string, share double", rows
    )
    snapshots_df = create_df(
        spark, "host string, clock bigint", [("h", 1), ("h", 1), ("h", 2)]
    )
    packed_df = pack_json(report_df, snapshots=snapshots_df)
    payloads = {row.clock: row.value_text for row in packed_df.collect()}
    assert payloads[1].endswith('{"text":null,"share":0.1}]') and payloads[2] == "[]"
    unpacked_df = unpack_json(packed_df, entry_schema(report_df))
    assert_same_rows(unpacked_df.drop("entries"), rows)


# "big" has two cycles joined by a bridge, a shortcut, a self-loop and two sinks; "small" is separate.
EDGES = [("big", *pair) for pair in "bc cd db de ef fe fg dg ab aa ah".split()]
EDGES += [("small", "x", "y"), ("small", "y", "x"), ("small", "y", "z")]
EDGES_SCHEMA = "graph string, src string, dst string"


def compute_hop_distances():
    hops = dict.fromkeys(EDGES, 1)
    for length in range(1, len(EDGES)):
        for (graph, src, via), (_, edge_src, dst) in itertools.product(
            list(hops), EDGES
        ):
            if via == edge_src and hops[graph, src, via] == length:
                hops.setdefault((graph, src, dst), length + 1)
    return hops


def test_all_pairs_shortest_paths(spark):
    expected = [(*pair, hops) for pair, hops in compute_hop_distances().items()]
    assert_same_rows(
        graphs.shortest_paths(create_df(spark, EDGES_SCHEMA, EDGES), ["graph"]),
        expected,
    )


def test_paths_to_sinks_traverse_cycles(spark):
    expected = [
        (*pair, hops)
        for pair, hops in compute_hop_distances().items()
        if pair[2] in "ghz"
    ]
    paths_df = graphs.paths_to_sinks(create_df(spark, EDGES_SCHEMA, EDGES), ["graph"])
    assert_same_rows(paths_df, expected)


def test_cycles_joined_by_bridge_are_separate_components(spark):
    components = [("big", "bcd"), ("big", "ef"), ("small", "xy")]
    expected = [
        (graph, node, nodes[0]) for graph, nodes in components for node in nodes
    ]
    assert_same_rows(
        graphs.find_cycles(create_df(spark, EDGES_SCHEMA, EDGES), ["graph"]), expected
    )


def test_graph_operators_handle_high_fan_out_long_chains_and_long_cycles(spark):
    edges = [("fan", n, 0) for n in range(1, 301)] + [
        ("fan", 0, -n) for n in range(1, 301)
    ]
    edges += [("chain", n, n + 1) for n in range(500)]
    edges += [("cycle", n, (n + 1) % 500) for n in range(500)] + [("cycle", -1, 0)]
    edges_df = create_df(spark, "graph string, src bigint, dst bigint", edges)
    path_stats_df = (
        graphs.paths_to_sinks(edges_df, ["graph"])
        .groupBy("graph")
        .agg(F.count("*"), F.sum("hops"))
    )
    assert_same_rows(
        path_stats_df, [("fan", 301 * 300, 601 * 300), ("chain", 500, 500 * 501 // 2)]
    )
    assert_same_rows(
        graphs.find_cycles(edges_df, ["graph"]), [("cycle", n, 0) for n in range(500)]
    )
