"""Alerting jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.joins import lookup_join, union_all
from fleetlens.operators.timeframes import bounds
from fleetlens.plans.alerts import evaluation, rules
from fleetlens.plans.alerts.ledger import ProblemLedger, to_signals
from fleetlens.plans.alerts.rules import CLUSTER_RULES, PING_KEY, Rule, SilenceRule
from fleetlens.plans.catalog.hosts import host_groups
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sources.landed import read_table


def detect_problems(
    spark: SparkSession,
    source: str,
    selected_rules: Sequence[Rule],
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Evaluate the selected rules over the landed polls and pings, without suppression.

    Data outside ``start`` to ``end`` is ignored. Filtering by ``host`` gives the same problems for
    that host as a fleet-wide run, because silence is measured against the whole feed's time range.
    """
    problem_dfs = []
    if poll_rules := [
        rule for rule in selected_rules if not isinstance(rule, SilenceRule)
    ]:
        polls = read_table(spark, source, "node_polls", host, start, end)
        problem_dfs.append(evaluation.poll_problems(polls, poll_rules))
    for rule in selected_rules:
        if isinstance(rule, SilenceRule):
            table = "agent_samples" if rule.signal == "ping" else "node_polls"
            feed = read_table(spark, source, table, start=start, end=end)
            hosts = read_table(spark, source, "monitored_hosts")
            problem_dfs.append(_silence_problems(feed, hosts, rule, host))
    return union_all(problem_dfs)


def _silence_problems(
    feed: DataFrame, hosts: DataFrame, rule: SilenceRule, host: str | None
) -> DataFrame:
    signals = (
        feed.where(F.col("item_key") == PING_KEY) if rule.signal == "ping" else feed
    )
    if host is not None:
        signals = signals.where(F.col("host") == host)
        hosts = hosts.where(F.col("name") == host)
    return evaluation.silence_problems(signals, hosts, rule, bounds(feed))


def _unsuppressed_problems(spark: SparkSession, source: str) -> DataFrame:
    problems = materialize(detect_problems(spark, source, CLUSTER_RULES))
    return evaluation.suppress_dependents(problems, CLUSTER_RULES)


def summarize_by_group(problems: DataFrame, hosts: DataFrame) -> DataFrame:
    """Aggregate problem counts and durations by environment, host group and rule.

    Problems are pre-aggregated per host, so only those totals fan out in the join to host groups.
    """
    duration = F.col("end_clock") - F.col("start_clock")
    per_host = problems.groupBy("host", "rule").agg(
        F.count("*").alias("problems"),
        F.count("end_clock").alias("ended"),
        F.sum(duration).alias("seconds"),
        F.max(duration).alias("longest"),
    )
    memberships = host_groups(hosts).select("host", "env", "host_group").distinct()
    return (
        lookup_join(per_host, memberships, ["host"], "left")
        .groupBy("env", "host_group", "rule")
        .agg(
            F.sum("problems").alias("problems"),
            F.count("*").alias("hosts"),
            (F.sum("problems") - F.sum("ended")).alias("open_problems"),
            F.try_divide(F.sum("seconds"), F.sum("ended")).alias("mean_seconds"),
            F.max("longest").alias("max_seconds"),
        )
    )


def cluster_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    suppress: bool = True,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Evaluate all seven cluster rules and incrementally update the ``problems`` table.

    A later run needs only the new polls and pings, which ``start`` and ``end`` can select by clock.
    It closes problems that have ended and retracts those invalidated by late data. Without
    ``suppress`` every rule fires independently, as in version 5.2 templates.
    """
    hosts = read_table(spark, source, "monitored_hosts")
    polls = read_table(spark, source, "node_polls", start=start, end=end)
    samples = read_table(spark, source, "agent_samples", start=start, end=end)
    ledger = ProblemLedger(hosts, resolve_output_folder(spark, output))
    ledger.update(to_signals(polls, samples))
    return ledger.problems(suppress)


def problems_by_host_group(spark: SparkSession, source: str) -> DataFrame:
    """Summarize unsuppressed problems by host group and rule to show each team's alert load."""
    hosts = read_table(spark, source, "monitored_hosts")
    return summarize_by_group(_unsuppressed_problems(spark, source), hosts)


def _run_alert_rule(
    spark: SparkSession, source: str, rule: Rule, *filters: str | int | None
) -> DataFrame:
    problems = detect_problems(spark, source, [rule], *filters)
    return evaluation.with_routing(problems, [rule]).drop("rule")


def alert_agent_unreachable(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for registered hosts whose agent sent no ping for five minutes."""
    return _run_alert_rule(spark, source, rules.AGENT_UNREACHABLE, host, start, end)


def alert_collector_broken(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for nodes whose health polls have all failed for five minutes."""
    return _run_alert_rule(spark, source, rules.COLLECTOR_BROKEN, host, start, end)


def alert_no_data(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for registered nodes that sent no health poll for ten minutes."""
    return _run_alert_rule(spark, source, rules.NO_DATA, host, start, end)


def alert_config_changed(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for nodes whose configuration text changed."""
    return _run_alert_rule(spark, source, rules.CONFIG_CHANGED, host, start, end)


def alert_node_down(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for nodes that have not reported a running state for five minutes."""
    return _run_alert_rule(spark, source, rules.NODE_DOWN, host, start, end)


def alert_members_changed(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for nodes whose number of visible cluster members changed."""
    return _run_alert_rule(spark, source, rules.MEMBERS_CHANGED, host, start, end)


def alert_member_unreachable(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return problems for nodes that could not reach a member's database for sixteen minutes."""
    return _run_alert_rule(spark, source, rules.MEMBER_UNREACHABLE, host, start, end)
