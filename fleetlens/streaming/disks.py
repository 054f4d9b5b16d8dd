"""Streaming disk performance metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE
from fleetlens.operators.ranking import latest_row
from fleetlens.plans.disks import performance
from fleetlens.session import run_together
from fleetlens.streaming.carry import BatchStateTable
from fleetlens.streaming.ordering import make_ordered_batch_handler
from fleetlens.streaming.runner import TriggerConfig, StreamJob


def stream_disk_performance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    allowed_lateness: int = 10 * MINUTE,
) -> DataFrame:
    """Upsert each disk's eleven metric series into ``disk_history`` as counter lines arrive.

    Each host's lines may arrive up to ``allowed_lateness`` seconds out of order, with no limit on
    time skew between hosts. Lines that arrive too late go to ``late_disk_counters``, and malformed
    lines to ``disk_line_quarantine``. Run ``disk_performance`` with the same output to backfill the
    late lines.
    """
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    state = BatchStateTable(spark, f"{job.progress}/last_counters")
    history = performance.open_disk_history(spark, job.output)

    def update_history(ready_df: DataFrame, batch_id: int) -> None:
        counters_df = state.prepend_to(ready_df, batch_id)
        history.remove_superseded()
        run_together(
            spark,
            partial(
                history.merge,
                performance.build_disk_samples(counters_df, F.col("is_new")),
            ),
            partial(
                state.save, latest_row(counters_df, performance.DEVICE_KEY), batch_id
            ),
        )

    ordered_handler = make_ordered_batch_handler(
        job, allowed_lateness, "late_disk_counters", update_history
    )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        valid_df = lines_df.where(F.col("valid") | F.col("is_end"))
        run_together(
            spark,
            partial(performance.quarantine_invalid, lines_df, job.output),
            partial(
                ordered_handler,
                valid_df.select(*performance.counter_columns(), "is_end"),
                batch_id,
            ),
        )

    job.for_each_batch(
        job.with_end_mark(performance.parse_lines(job.read("disk_lines"))),
        process_batch,
    )
    return performance.read_disk_series(history)
