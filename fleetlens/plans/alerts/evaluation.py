"""Alert rule evaluation over polls and pings.

A problem is a period in which a rule fires on a host: ``host``, ``rule``, ``start_clock`` and an
``end_clock`` that is null while it is open.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import literal_map
from fleetlens.operators.intervals import end_clock_or_max, flag_to_periods
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import ScanAggregate, greatest, look_back, nearest
from fleetlens.operators.series import find_gaps
from fleetlens.plans.alerts.rules import ChangeRule, Rule, SilenceRule, SustainedRule
from fleetlens.plans.catalog.hosts import host_names
from fleetlens.plans.nodes.health import evaluate_poll_health
from fleetlens.plans.nodes.readiness import config_digest
from fleetlens.sources.schemas import SNAPSHOT_KEY

PollRule = SustainedRule | ChangeRule

PROBLEM_KEY = ("host", "rule", "start_clock")


def extract_observations(polls: DataFrame, rules: Sequence[PollRule]) -> DataFrame:
    """Project each poll to one input column per rule, without deduplicating."""

    def input_expr(rule: PollRule) -> Column:
        return F.expr(rule.healthy if isinstance(rule, SustainedRule) else rule.value)

    status = evaluate_poll_health(polls, config_digest())
    return status.select(
        *SNAPSHOT_KEY, *[input_expr(rule).alias(rule.name) for rule in rules]
    )


def _rule_state(rule: PollRule) -> ScanAggregate:
    """Return the aggregate that tracks a rule's state across earlier polls.

    "Never healthy in the last n seconds" needs only the last healthy clock, not a sliding window.
    """
    if isinstance(rule, SustainedRule):
        return greatest(F.when(F.col(rule.name), F.col("clock")))
    return nearest(rule.name)


def _firing_condition(rule: PollRule, state: Column) -> Column:
    current = F.col(rule.name)
    if isinstance(rule, SustainedRule):
        is_firing = ~current & (
            state.isNull() | (F.col("clock") - state >= rule.seconds)
        )
    else:
        is_firing = state.isNotNull() & (current != state)
    return F.when(current.isNotNull(), is_firing)


def evaluate_rules(observations: DataFrame, rules: Sequence[PollRule]) -> DataFrame:
    """Compute ``firing`` for each ``rule`` and distinct observation in a single ordered scan."""
    state_aggs = {f"{rule.name}_memory": _rule_state(rule) for rule in rules}
    results = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            _firing_condition(rule, F.col(state_col)).alias("firing"),
        )
        for rule, state_col in zip(rules, state_aggs)
    ]
    return (
        look_back(observations, ["host"], **state_aggs)
        .select(*SNAPSHOT_KEY, F.inline(F.array(*results)))
        .where(F.col("firing").isNotNull())
    )


def evaluations_to_problems(evaluations: DataFrame) -> DataFrame:
    """Merge consecutive firing evaluations into problems. State persists between evaluations."""
    return flag_to_periods(evaluations, ["host", "rule"], "firing")


def poll_problems(polls: DataFrame, rules: Sequence[PollRule]) -> DataFrame:
    """Detect problems for the rules that are evaluated at every poll."""
    return evaluations_to_problems(
        evaluate_rules(extract_observations(polls, rules).distinct(), rules)
    )


def silence_problems(
    signals: DataFrame, hosts: DataFrame, rule: SilenceRule, time_range: tuple[int, int]
) -> DataFrame:
    """Detect problems for registered hosts that stop sending signals within ``time_range``.

    A host with no signals is treated as last seen at the start of the range.
    """
    start, as_of = time_range
    registered_hosts = host_names(hosts).select("host").distinct()
    gaps = find_gaps(signals, ["host"], rule.seconds, as_of)
    unseen_hosts = (
        registered_hosts.join(signals.select("host").distinct(), "host", "left_anti")
        .withColumn("start_clock", F.lit(start + rule.seconds).cast("long"))
        .where(F.col("start_clock") < as_of)
    )
    return (
        lookup_join(gaps, registered_hosts, ["host"], "left_semi")
        .unionByName(unseen_hosts, allowMissingColumns=True)
        .select("host", F.lit(rule.name).alias("rule"), "start_clock", "end_clock")
    )


def mark_suppressed(problems: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Flag a problem as ``explained`` if it starts while an ancestor rule is firing on its host.

    A rule has an open problem at a given time exactly when the running maximum of its end clocks
    exceeds that time, so one ordered scan per host avoids a self-join.
    """
    parents = dict.fromkeys(ancestor for rule in rules for ancestor in rule.ancestors())
    if not parents:
        return problems.withColumn("explained", F.lit(False))
    rule_name = F.col("rule")
    max_end_aggs = {
        f"{parent.name}_end": greatest(
            F.when(rule_name == parent.name, end_clock_or_max())
        )
        for parent in parents
    }
    is_suppressed = F.lit(False)
    for parent, end_col in zip(parents, max_end_aggs):
        dependents = [rule.name for rule in rules if parent in rule.ancestors()]
        is_suppressed |= rule_name.isin(dependents) & (
            F.col(end_col) > F.col("start_clock")
        )
    # Break ties on start_clock by depth so that ancestors are scanned first.
    depth = literal_map({rule.name: len(rule.ancestors()) for rule in rules})[rule_name]
    scanned_df = look_back(
        problems.withColumn("depth", depth),
        ["host"],
        ("start_clock", "depth"),
        **max_end_aggs,
    )
    return scanned_df.select(
        *problems.columns, is_suppressed.eqNullSafe(True).alias("explained")
    )


def suppress_dependents(problems: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop problems that are suppressed by an ancestor rule's problem."""
    return mark_suppressed(problems, rules).where(~F.col("explained")).drop("explained")


def with_routing(problems: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``severity`` and ``team`` of each problem's rule."""
    severities = literal_map({rule.name: rule.severity for rule in rules})
    teams = literal_map({rule.name: rule.team for rule in rules})
    return problems.withColumns(
        {
            "severity": severities[F.col("rule")].cast("string"),
            "team": teams[F.col("rule")].cast("string"),
        }
    )
