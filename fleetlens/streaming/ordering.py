"""Event-time ordering across micro-batches using per-host watermarks.

Spark's watermark tracks the maximum event time of the whole stream, so one host whose clock runs
ahead would make all other hosts' rows late. Here, buffering depends only on a row's own host.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clocks import day_of
from fleetlens.operators.joins import lookup_join
from fleetlens.session import cached, create_empty_df, run_together
from fleetlens.sinks.appending import append_new
from fleetlens.streaming.carry import BatchStateTable
from fleetlens.streaming.runner import StreamJob


def _max_clock_per_host(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("host").agg(F.max("clock").alias(alias))


def make_ordered_batch_handler(
    job: StreamJob,
    allowed_lateness: int,
    late_table: str,
    handler: Callable[[DataFrame, int], object],
) -> Callable[[DataFrame, int], None]:
    """Build a handler for ``job.with_end_mark`` batches that buffers rows until they are ready.

    A row is ready once its host has reported a clock more than ``allowed_lateness`` seconds later,
    or the input ends. ``handler`` receives it once, after all earlier rows of its host. A row at or
    before its host's last emitted clock is appended to ``late_table`` instead.
    """
    buffer_state = BatchStateTable(job.spark, f"{job.progress}/waiting")
    watermark_state = BatchStateTable(job.spark, f"{job.progress}/passed")

    def divert_late_rows(incoming_df: DataFrame, watermarks_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(incoming_df, watermarks_df, ["host"], "left")
        is_late = (F.col("clock") <= F.col("passed")).eqNullSafe(True)
        late_df = (
            joined_df.where(is_late)
            .drop("passed")
            .distinct()
            .withColumn("day", day_of())
        )
        if not late_df.isEmpty():
            append_new(
                late_df, f"{job.output}/{late_table}", incoming_df.columns, ["day"]
            )
        return joined_df.where(~is_late).drop("passed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = batch_df.where(~F.col("is_end")).drop("is_end")
        if (watermarks_df := watermark_state.before(batch_id)) is None:
            watermarks_df = create_empty_df(job.spark, "host string, passed bigint")
        else:
            pending_df = divert_late_rows(pending_df, watermarks_df).unionByName(
                buffer_state.before(batch_id)
            )
        if not batch_df.where("is_end").isEmpty():
            handler(pending_df.distinct(), batch_id)
            return
        with cached(
            lookup_join(
                pending_df.distinct(),
                _max_clock_per_host(pending_df, "newest"),
                ["host"],
            )
        ) as joined_df:
            is_ready = F.col("newest") - F.col("clock") > allowed_lateness
            ready_df, buffered_df = (
                joined_df.where(condition).drop("newest")
                for condition in (is_ready, ~is_ready)
            )
            new_watermarks_df = _max_clock_per_host(
                ready_df.select("host", "clock").union(watermarks_df), "passed"
            )
            run_together(
                job.spark,
                partial(handler, ready_df, batch_id),
                partial(buffer_state.save, buffered_df, batch_id),
                partial(watermark_state.save, new_watermarks_df, batch_id),
            )

    return process_batch
