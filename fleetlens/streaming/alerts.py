"""Streaming evaluation of alert rules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clocks import MINUTE, day_of
from fleetlens.operators.joins import lookup_join
from fleetlens.plans.alerts import evaluation
from fleetlens.plans.alerts.ledger import (
    ProblemLedger,
    to_signals,
    select_carryover_observations,
)
from fleetlens.plans.alerts.rules import CLUSTER_RULES, SustainedRule
from fleetlens.session import run_together
from fleetlens.sinks.appending import append_new, read_appended
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.streaming.carry import BatchStateTable
from fleetlens.streaming.ordering import make_ordered_batch_handler
from fleetlens.streaming.runner import TriggerConfig, StreamJob

SUSTAINED_RULES = [rule for rule in CLUSTER_RULES if isinstance(rule, SustainedRule)]

_EVENT_KEY = ("host", "rule", "clock")
_EVENT_SCHEMA = "host string, rule string, clock bigint, event string, day date"


def _detect_new_events(observations_df: DataFrame) -> DataFrame:
    """Return the problem open and close events that coincide with new observations."""
    problems_df = evaluation.evaluations_to_problems(
        evaluation.evaluate_rules(observations_df, SUSTAINED_RULES)
    )
    events_df = problems_df.toDF("host", "rule", "open", "close").unpivot(
        ["host", "rule"], ["open", "close"], "event", "clock"
    )
    # Force a sort-merge join: a staged batch takes only a few bytes per poll, so Spark would
    # otherwise broadcast even millions of rows.
    new_keys_df = observations_df.where("is_new").select(*SNAPSHOT_KEY).hint("merge")
    return lookup_join(events_df, new_keys_df, SNAPSHOT_KEY, "left_semi").withColumn(
        "day", day_of()
    )


def stream_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    allowed_lateness: int = 10 * MINUTE,
) -> DataFrame:
    """Append to ``alert_events`` whenever a five- or sixteen-minute rule opens or closes a problem.

    Each host's polls may arrive up to ``allowed_lateness`` seconds out of order, with no limit on
    time skew between hosts. Observations from polls that arrive too late go to ``late_polls``.
    """
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    path = f"{job.output}/alert_events"
    state = BatchStateTable(spark, f"{job.progress}/observations")

    def process_batch(ready_df: DataFrame, batch_id: int) -> None:
        observations_df = state.prepend_to(ready_df, batch_id)
        run_together(
            spark,
            partial(
                append_new,
                _detect_new_events(observations_df),
                path,
                _EVENT_KEY,
                ["day"],
            ),
            partial(
                state.save,
                select_carryover_observations(observations_df, SUSTAINED_RULES),
                batch_id,
            ),
        )

    stream_df = job.with_end_mark(
        evaluation.extract_observations(job.read("node_polls"), SUSTAINED_RULES)
    )
    job.for_each_batch(
        stream_df,
        make_ordered_batch_handler(job, allowed_lateness, "late_polls", process_batch),
    )
    return read_appended(spark, path, _EVENT_SCHEMA).drop("day")


def stream_cluster_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``problems`` for all seven rules, with dependencies, as polls and pings arrive.

    After each batch, the table matches ``cluster_alerts`` run on all input so far. Rows may arrive
    in any order and are not buffered: a late row retracts any problems it invalidates.
    """
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    ledger = ProblemLedger(read_table(spark, source, "monitored_hosts"), job.output)
    signals_df = to_signals(job.read("node_polls"), job.read("agent_samples"))
    job.for_each_batch(signals_df, lambda batch_df, _: ledger.update(batch_df))
    return ledger.problems()
