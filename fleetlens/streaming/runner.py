"""Lifecycle management for streaming jobs: start, resume and finalize."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlens import storage
from fleetlens.functions.clocks import END_OF_TIME
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import union_all
from fleetlens.session import resolve_output_folder, scratch_scope, unless_chosen
from fleetlens.sources.landed import stream_table

logger = logging.getLogger(__name__)

StopCondition = Literal["stopped", "caught_up", "end"]

# Keep state on disk, because an entire backlog goes through the state store in one batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Stop condition and micro-batch size for a stream.

    ``until`` is one of:

    - ``"stopped"``: run until stopped, processing files as they arrive;
    - ``"caught_up"``: process the available files and stop. The latest minutes stay in the state
      store, because late rows may still arrive. A later run resumes from the checkpoint;
    - ``"end"``: the input is complete, so also flush those minutes. The stream cannot be resumed.

    The default is ``"caught_up"`` for a job with a progress folder and ``"end"`` for one without,
    which could not be resumed anyway.
    """

    until: StopCondition | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.until not in (None, *get_args(StopCondition)):
            raise ValueError(
                f"until must be one of {get_args(StopCondition)}, not {self.until!r}"
            )


class StreamJob:
    """A single run of a streaming job that reads ``source`` and checkpoints under ``progress``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        progress: str | None,
        trigger_config: TriggerConfig,
    ) -> None:
        if progress and not output:
            raise ValueError(
                "A stream that keeps its progress needs an output folder too"
            )
        self.spark = spark
        self.source = source
        self.output = resolve_output_folder(spark, output)
        self.progress = resolve_output_folder(spark, progress)
        self._until = trigger_config.until or ("caught_up" if progress else "end")
        self._files_per_batch = trigger_config.files_per_batch
        self._end_folder = f"{self.progress}/end_of_input"
        storage.make_folder(spark, self._end_folder)

    def read(self, table: str, paced: bool = True) -> DataFrame:
        """Read a landing table as a stream, applying the per-batch file limit if ``paced``."""
        max_files = self._files_per_batch if paced else None
        return stream_table(self.spark, self.source, table, max_files)

    def watermarked(
        self, df: DataFrame, epoch_seconds: Column, max_lateness: int
    ) -> DataFrame:
        """Add ``event_time`` with a watermark that allows rows up to ``max_lateness`` seconds late.

        A watermark only advances when rows arrive, so end of input is signalled by a sentinel row
        that advances it past all event times and is then dropped. The optimization barrier stops
        predicate pushdown from dropping the sentinel before it updates the watermark.
        """
        sentinel_time = F.timestamp_seconds(F.lit(END_OF_TIME))
        sentinel_df = self.spark.readStream.text(self._end_folder).select(
            sentinel_time.alias("event_time")
        )
        watermarked_df = (
            df.withColumn("event_time", F.timestamp_seconds(epoch_seconds))
            .unionByName(sentinel_df, allowMissingColumns=True)
            .withWatermark("event_time", f"{max_lateness + 1} seconds")
        )
        return optimization_barrier(watermarked_df, but=["event_time"]).where(
            F.col("event_time") < sentinel_time
        )

    def with_end_mark(self, df: DataFrame) -> DataFrame:
        """Add ``is_end``, true only for an otherwise null sentinel row emitted at end of input."""
        sentinel_df = self.spark.readStream.text(self._end_folder).select(
            F.lit(True).alias("is_end")
        )
        return union_all([df.withColumn("is_end", F.lit(False)), sentinel_df])

    def append_to(self, df: DataFrame, table: str) -> DataFrame:
        """Append each row exactly once to a table partitioned by ``day`` and return the table."""
        path = f"{self.output}/{table}"
        self._run(
            df.writeStream.format("parquet").option("path", path).partitionBy("day")
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Run the stream and call ``handler`` with each non-empty micro-batch and its ID.

        The last batch is replayed after a failure, so ``handler`` must be idempotent. Each batch is
        staged in scratch storage first, so the streaming state is updated only once, even if
        ``handler`` reads the batch repeatedly or an executor is lost.
        """

        def stage_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                staging_path = resolve_output_folder(self.spark, None)
                batch_df.write.parquet(staging_path)
                staged_df = self.spark.read.schema(batch_df.schema).parquet(
                    staging_path
                )
                if not staged_df.isEmpty():
                    handler(staged_df, batch_id)

        self._run(df.writeStream.outputMode(mode).foreachBatch(stage_and_handle))

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", f"{self.progress}/checkpoint")
        if self._until != "stopped":
            writer = writer.trigger(availableNow=True)
        end_marker_path = f"{self._end_folder}/end.txt"
        if storage.exists(self.spark, end_marker_path):
            if self._until != "end":
                raise ValueError(
                    f"The stream at {self.progress} has ended and cannot be resumed"
                )
        elif self._until == "end":
            if self._files_per_batch:
                self._await(writer)
            storage.write_text(self.spark, end_marker_path, "end of input\n")
        self._await(writer)

    def _await(self, writer: DataStreamWriter) -> None:
        with unless_chosen(self.spark, STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        state_operators = [
            op for batch in query.recentProgress for op in batch.stateOperators
        ]
        if num_dropped := sum(op.numRowsDroppedByWatermark for op in state_operators):
            logger.warning(
                "%d rows landed too far out of order and were left out", num_dropped
            )
