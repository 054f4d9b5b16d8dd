"""Incremental updates to the problems table from polls and pings that may arrive out of order.

Polls and pings are reduced to *signals*, which are partitioned by day. An update re-evaluates the
rules from a *cutoff*, a midnight at least a day before its earliest new signal. From before the
cutoff it needs only a checkpoint of a few signals per host and the problems that were open then.
Late data is never dropped: an older signal just moves the cutoff back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY, END_OF_TIME, day_of
from fleetlens.operators.intervals import end_clock_or_max
from fleetlens.operators.joins import lookup_join, union_all
from fleetlens.operators.timeframes import bounds, filter_time_range
from fleetlens.plans.alerts import evaluation
from fleetlens.plans.alerts.evaluation import PROBLEM_KEY, PollRule
from fleetlens.plans.alerts.rules import (
    CLUSTER_RULES,
    PING_KEY,
    SilenceRule,
    SustainedRule,
)
from fleetlens.session import materialize
from fleetlens.sinks.appending import append_new, read_appended
from fleetlens.sinks.daily import DailyTable
from fleetlens.sinks.versioned import VersionedTable

SILENCE_RULES = [rule for rule in CLUSTER_RULES if isinstance(rule, SilenceRule)]
POLL_RULES = [rule for rule in CLUSTER_RULES if rule not in SILENCE_RULES]

_SIGNAL_KEY = ("clock", "host", "signal")
_PERIOD_COLUMNS = (*PROBLEM_KEY, "end_clock")
_PROBLEM_SCHEMA = """
    host string, rule string, start_clock bigint, end_clock bigint, severity string, team string,
    explained boolean
"""


def problem_table(spark: SparkSession, output: str) -> DailyTable:
    """Return the problems table, partitioned by end day. Open problems use a far-future day."""
    end = F.coalesce("end_clock", F.lit(END_OF_TIME))
    return DailyTable(spark, f"{output}/problems", _PROBLEM_SCHEMA, PROBLEM_KEY, end)


def to_signals(polls: DataFrame, samples: DataFrame) -> DataFrame:
    """Convert both feeds to signals. Non-ping samples only contribute their timestamp."""
    ping_host = F.when(F.col("item_key") == PING_KEY, F.col("host")).alias("host")
    return union_all(
        [
            evaluation.extract_observations(polls, POLL_RULES).withColumn(
                "signal", F.lit("poll")
            ),
            samples.select(ping_host, "clock", F.lit("ping").alias("signal")),
        ]
    )


def select_carryover_observations(
    observations: DataFrame, rules: Sequence[PollRule], *extra_conditions: Column
) -> DataFrame:
    """Select the observations needed to resume rule evaluation for each host.

    These are the latest that each rule evaluated, the latest it found healthy, and the latest that
    matches each of ``extra_conditions``.
    """
    conditions = [F.col(rule.name).isNotNull() for rule in rules]
    conditions += [
        F.col(rule.name) for rule in rules if isinstance(rule, SustainedRule)
    ]
    observation = F.struct("clock", *observations.drop("host", "clock").columns)
    latest = F.array(
        *[F.max(F.when(cond, observation)) for cond in [*conditions, *extra_conditions]]
    )
    per_host = observations.groupBy("host").agg(
        F.array_distinct(latest).alias("newest")
    )
    return per_host.select("host", F.inline(F.array_compact("newest"))).select(
        *observations.columns
    )


def _with_feed_ranges(df: DataFrame, signals: DataFrame) -> DataFrame:
    """Add ``day``, and null-host rows marking each feed's first and last clock in ``signals``."""
    endpoints = F.explode(
        F.array_distinct(F.array(F.min("clock"), F.max("clock")))
    ).alias("clock")
    return union_all([df, signals.groupBy("signal").agg(endpoints)]).withColumn(
        "day", day_of()
    )


def _feed_ranges(signals: DataFrame) -> dict[str, tuple[int, int]]:
    ranges = signals.groupBy("signal").agg(F.min("clock"), F.max("clock")).collect()
    return {signal: (first, last) for signal, first, last in ranges}


class ProblemLedger:
    """Maintains ``problems`` and the ``alert_signals`` they are derived from, under ``output``."""

    def __init__(self, hosts: DataFrame, output: str) -> None:
        self._spark = hosts.sparkSession
        self._hosts = hosts
        self._table = problem_table(self._spark, output)
        self._signals = f"{output}/alert_signals"
        self._past = VersionedTable(self._spark, f"{output}/alert_past")

    def problems(self, suppress: bool = True) -> DataFrame:
        """Return the stored problems, excluding suppressed ones if ``suppress`` is set."""
        stored_df = self._table.read()
        return (stored_df.where(~F.col("explained")) if suppress else stored_df).drop(
            "explained"
        )

    def update(self, signals: DataFrame) -> None:
        """Ingest signals, skipping duplicates, and open, close or retract problems accordingly.

        New signals are written last, so a retry after an interrupted update still sees them as new.
        """
        incoming = _with_feed_ranges(signals.dropna(subset="host").distinct(), signals)
        if not self._table.is_written():
            self._table.merge(self._judged(self._raise(self._store(incoming))))
            return
        stored_signals = read_appended(self._spark, self._signals, incoming.schema)
        existing_keys = filter_time_range(stored_signals, *bounds(signals)).select(
            *_SIGNAL_KEY
        )
        new_signals = materialize(
            lookup_join(incoming, existing_keys, _SIGNAL_KEY, "left_anti")
        )
        if new_signals.isEmpty():
            return
        self._table.remove_superseded()
        cutoff, context = self._context(stored_signals, new_signals)
        self._revise(context.unionByName(new_signals), cutoff)
        self._store(new_signals)

    def _store(self, signals: DataFrame) -> DataFrame:
        return append_new(signals, self._signals, _SIGNAL_KEY, ["day"])

    def _context(
        self, stored_signals: DataFrame, new_signals: DataFrame
    ) -> tuple[int, DataFrame]:
        """Return a cutoff and the stored signals needed to re-evaluate the rules from it.

        The cutoff precedes everything ``new_signals`` can affect, including gaps since a feed's
        last stored clock, which only become detectable once that feed advances.
        """

        def load_checkpoint() -> tuple[int | None, DataFrame]:
            checkpoint = self._past.read()
            if checkpoint is None or (row := checkpoint.first()) is None:
                return None, stored_signals
            return row.cut, checkpoint.drop("cut").unionByName(
                filter_time_range(stored_signals, start=row.cut)
            )

        cutoff, context = load_checkpoint()
        stored_ranges = _feed_ranges(context)
        earliest_change = min(
            min(first, stored_ranges.get(signal, (first, first))[1])
            for signal, (first, _) in _feed_ranges(new_signals).items()
        )
        if cutoff is not None and cutoff <= earliest_change < cutoff + 2 * DAY:
            return cutoff, context
        new_cutoff = earliest_change - earliest_change % DAY - DAY
        history = filter_time_range(
            stored_signals if cutoff is None or new_cutoff < cutoff else context,
            end=new_cutoff - 1,
        )
        signal_conditions = [F.col("signal") == rule.signal for rule in SILENCE_RULES]
        carryover = select_carryover_observations(
            history.dropna(subset="host"), POLL_RULES, *signal_conditions
        )
        self._past.replace(
            _with_feed_ranges(carryover, history).withColumn("cut", F.lit(new_cutoff))
        )
        self._past.remove_superseded()
        return new_cutoff, load_checkpoint()[1]

    def _raise(
        self,
        signals: DataFrame,
        cutoff: int | None = None,
        initial_state: DataFrame | None = None,
    ) -> DataFrame:
        """Detect problems that are still open or end at or after ``cutoff``.

        ``initial_state`` holds the firing evaluations that opened problems before the cutoff.
        """
        polls = signals.where((F.col("signal") == "poll") & F.col("host").isNotNull())
        evaluations = filter_time_range(
            evaluation.evaluate_rules(polls.drop("signal", "day"), POLL_RULES), cutoff
        )
        if initial_state is not None:
            evaluations = evaluations.unionByName(initial_state)
        problem_dfs = [evaluation.evaluations_to_problems(evaluations)]
        ranges = _feed_ranges(signals)
        for rule in SILENCE_RULES:
            if time_range := ranges.get(rule.signal):
                rule_signals = signals.where(F.col("signal") == rule.signal).dropna(
                    subset="host"
                )
                problem_dfs.append(
                    evaluation.silence_problems(
                        rule_signals, self._hosts, rule, time_range
                    )
                )
        # Only carryover signals precede the cutoff, so gaps between them are spurious.
        return materialize(
            union_all(problem_dfs).where(
                F.lit(cutoff is None) | (end_clock_or_max() >= cutoff)
            )
        )

    def _judged(self, problems: DataFrame) -> DataFrame:
        flagged_df = evaluation.mark_suppressed(problems, CLUSTER_RULES)
        return evaluation.with_routing(flagged_df, CLUSTER_RULES)

    def _revise(self, signals: DataFrame, cutoff: int) -> None:
        """Replace problems from ``cutoff`` onward and recompute suppression where it may change.

        This can extend before the cutoff when a host sends its first signal: its silence problem is
        retracted, and the problems it had suppressed reappear.
        """
        current_df = self._table.read(cutoff).select(*_PERIOD_COLUMNS)
        poll_problems = current_df.where(
            F.col("rule").isin([rule.name for rule in POLL_RULES])
        )
        initial_state = poll_problems.where(F.col("start_clock") < cutoff).select(
            "host",
            F.col("start_clock").alias("clock"),
            "rule",
            F.lit(True).alias("firing"),
        )
        detected_df = self._raise(signals, cutoff, initial_state)
        unmatched_keys = (
            detected_df.unionByName(current_df)
            .groupBy(*PROBLEM_KEY)
            .count()
            .where("count = 1")
        )
        recompute_from = unmatched_keys.agg(
            F.least(F.min("start_clock"), F.lit(cutoff))
        ).first()[0]
        stored_df = self._table.read(recompute_from)
        flagged_df = self._judged(
            detected_df.unionByName(
                stored_df.where(end_clock_or_max() < cutoff).select(*_PERIOD_COLUMNS)
            )
        )
        earlier_df = stored_df.where(F.col("start_clock") < recompute_from)
        preserved_flags = earlier_df.select(
            *PROBLEM_KEY, F.col("explained").alias("settled")
        )
        problems = lookup_join(flagged_df, preserved_flags, PROBLEM_KEY, "left")
        self._table.merge(
            problems.withColumn("explained", F.coalesce("settled", "explained")),
            stored_df,
        )
