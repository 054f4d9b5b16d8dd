"""Streaming jobs for samples pushed by agents. Files must arrive in ``received`` order."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE, day_of
from fleetlens.operators.heartbeat import discard_unchanged
from fleetlens.operators.intervals import flag_to_periods
from fleetlens.operators.ranking import latest_row
from fleetlens.operators.series import has_value, find_gaps, value_summary
from fleetlens.operators.timeframes import bounds
from fleetlens.plans.alerts.thresholds import (
    DEFAULT_LIMITS,
    Limits,
    check_limits,
    has_limit,
)
from fleetlens.plans.history.derived import changes_and_rates
from fleetlens.session import cached, run_together
from fleetlens.sinks.appending import append_new, read_appended
from fleetlens.sinks.history import SAMPLE_KEY
from fleetlens.sinks.versioned import VersionedTable
from fleetlens.sources.schemas import SERIES_KEY, VALUE_COLUMNS
from fleetlens.streaming.carry import BatchStateTable
from fleetlens.streaming.runner import TriggerConfig, StreamJob

logger = logging.getLogger(__name__)

# Maximum allowed delay between a sample's clock and its arrival.
MAX_DELAY = 10 * MINUTE

_SERIES_SCHEMA = "host string, item_key string"
_PERIOD_SCHEMA = f"{_SERIES_SCHEMA}, start_clock bigint, end_clock bigint"
_VALUES_SCHEMA = "value_num double, value_text string"


def deduplicate_with_watermark(job: StreamJob, *columns: str) -> DataFrame:
    """Deduplicate agent samples, buffering each until no earlier sample can be accepted.

    Each row holds the ``sample`` with the lowest ``seq`` for a series and clock, with the given
    ``columns``, and a count of the series' ``late`` samples received at that time. Event time is
    the acceptance deadline for that clock.

    Late rows have a separate watermark based on ``received``. Spark uses the minimum of the two
    watermarks, so a host whose clock runs ahead cannot make other hosts' samples appear late.
    """
    samples_df = job.read("agent_samples")
    is_late = F.col("received") - F.col("clock") > MAX_DELAY
    sample = F.struct("seq", "clock", *columns).alias("sample")
    base_columns = (*SERIES_KEY, "clock", "received")
    on_time_df = job.watermarked(
        samples_df.select(*base_columns, sample), F.col("clock") + MAX_DELAY, MAX_DELAY
    )
    late_df = job.watermarked(
        samples_df.select(*base_columns), F.col("received") + MAX_DELAY, MAX_DELAY
    )
    return (
        on_time_df.where(~is_late)
        .unionByName(late_df.where(is_late), allowMissingColumns=True)
        .groupBy("event_time", *SERIES_KEY)
        .agg(
            F.min("sample").alias("sample"),
            F.count_if(F.col("sample").isNull()).alias("late"),
        )
    )


def _select_accepted_samples(deduplicated_df: DataFrame) -> DataFrame:
    return deduplicated_df.where(F.col("sample").isNotNull()).select(
        *SERIES_KEY, "sample.*"
    )


def _stream_values(job: StreamJob) -> DataFrame:
    return (
        _select_accepted_samples(deduplicate_with_watermark(job, *VALUE_COLUMNS))
        .drop("seq")
        .where(has_value())
    )


def _append_samples(rows: DataFrame, path: str) -> None:
    append_new(rows.withColumn("day", day_of()), path, SAMPLE_KEY, ["day"])


def _read_appended_samples(job: StreamJob, path: str, columns_ddl: str) -> DataFrame:
    schema = f"{_SERIES_SCHEMA}, clock bigint, {columns_ddl}, day date"
    return read_appended(job.spark, path, schema).drop("day")


def _process_series_incrementally(
    job: StreamJob,
    samples_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
) -> None:
    """Apply ``transform`` to each batch plus each series' last output row, and append new rows."""
    state = BatchStateTable(job.spark, f"{job.progress}/last_samples")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(transform(state.prepend_to(batch_df, batch_id))) as rows:
            run_together(
                job.spark,
                partial(_append_samples, rows.where("is_new").drop("is_new"), path),
                partial(
                    state.save,
                    latest_row(rows, SERIES_KEY).select(batch_df.columns),
                    batch_id,
                ),
            )

    job.for_each_batch(samples_df, process_batch)


def stream_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest out-of-order samples into ``accepted_samples``, dropping duplicates and late samples.

    The number of late samples is logged, and stored by series and arrival time in ``late_samples``.
    """
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    accepted_path = f"{job.output}/accepted_samples"
    late_path = f"{job.output}/late_samples"

    def write_batch(batch_df: DataFrame, _: int) -> None:
        arrival_time = (F.unix_seconds("event_time") - MAX_DELAY).alias("clock")
        late_df = batch_df.where(F.col("late") > 0).select(
            *SERIES_KEY, arrival_time, "late"
        )
        run_together(
            spark,
            partial(_append_samples, _select_accepted_samples(batch_df), accepted_path),
            partial(_append_samples, late_df, late_path),
        )

    job.for_each_batch(
        deduplicate_with_watermark(job, "received", *VALUE_COLUMNS), write_batch
    )
    late_count = (
        _read_appended_samples(job, late_path, "late bigint")
        .agg(F.sum("late"))
        .first()[0]
    )
    logger.info(
        "%d samples so far came more than %d seconds late", late_count or 0, MAX_DELAY
    )
    return _read_appended_samples(
        job, accepted_path, f"seq bigint, received bigint, {_VALUES_SCHEMA}"
    )


def stream_downsample(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    bucket_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Write each series' count, min, mean and max to ``downsampled`` as tumbling windows close."""
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    duration = f"{bucket_seconds} seconds"
    window = F.window(
        "event_time", duration, duration, f"{MAX_DELAY % bucket_seconds} seconds"
    )
    buckets_df = (
        deduplicate_with_watermark(job, "value_num")
        .groupBy(*SERIES_KEY, window.alias("bucket"))
        .agg(*value_summary("sample.value_num"))
        .where(F.col("num") > 0)
        .withColumn("bucket", F.unix_seconds("bucket.start") - MAX_DELAY)
    )
    return job.append_to(
        buckets_df.withColumn("day", day_of("bucket")), "downsampled"
    ).drop("day")


def stream_latest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each series' latest value into ``current_values``, regardless of arrival order."""
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    table = VersionedTable(spark, f"{job.output}/current_values", SERIES_KEY)
    latest_sample = F.max_by(
        F.struct("clock", "seq", *VALUE_COLUMNS),
        F.struct("clock", F.bitwise_not("seq")),
    )
    updates_df = (
        job.read("agent_samples")
        .where(has_value())
        .groupBy(*SERIES_KEY)
        .agg(latest_sample.alias("new"))
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df)
        table.remove_superseded()

    job.for_each_batch(
        updates_df.select(*SERIES_KEY, "new.*"), upsert_batch, mode="update"
    )
    return table.read_or_empty(
        f"{_SERIES_SCHEMA}, clock bigint, seq bigint, {_VALUES_SCHEMA}"
    )


def stream_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a change flag and rate of increase for each sample to ``rates``."""
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    path = f"{job.output}/rates"
    _process_series_incrementally(job, _stream_values(job), changes_and_rates, path)
    return _read_appended_samples(job, path, "changed boolean, rate double")


def stream_discard_unchanged(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    heartbeat: int = 5 * MINUTE,
) -> DataFrame:
    """Append samples to ``thinned_samples``, dropping unchanged values between heartbeats."""
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    path = f"{job.output}/thinned_samples"
    drop_unchanged = partial(
        discard_unchanged, keys=SERIES_KEY, values=VALUE_COLUMNS, heartbeat=heartbeat
    )
    _process_series_incrementally(job, _stream_values(job), drop_unchanged, path)
    return _read_appended_samples(job, path, _VALUES_SCHEMA)


def stream_silence(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    gap_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Track gaps in each series in ``silences``.

    A gap opens once other series advance more than ``gap_seconds`` past the series' last sample,
    and closes with its next sample.
    """
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    table = VersionedTable(
        spark, f"{job.output}/silences", [*SERIES_KEY, "start_clock"]
    )
    state = BatchStateTable(spark, f"{job.progress}/last_clocks")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clocks_df = state.prepend_to(batch_df, batch_id)
        state_clock = F.when(~F.col("is_new"), F.col("clock"))
        previous_max_clock, max_clock = clocks_df.agg(
            F.max(state_clock), F.max("clock")
        ).first()
        gaps_df = find_gaps(clocks_df, SERIES_KEY, gap_seconds, max_clock)
        if previous_max_clock is not None:
            is_already_open = F.col("end_clock").isNull() & (
                F.col("start_clock") < previous_max_clock
            )
            gaps_df = gaps_df.where(~is_already_open)
        last_seen_df = clocks_df.groupBy(*SERIES_KEY).agg(F.max("clock").alias("clock"))
        run_together(
            spark,
            partial(table.upsert, gaps_df),
            partial(state.save, last_seen_df, batch_id),
        )
        table.remove_superseded()

    job.for_each_batch(
        _select_accepted_samples(deduplicate_with_watermark(job)).drop("seq"),
        process_batch,
    )
    return table.read_or_empty(_PERIOD_SCHEMA)


def stream_threshold_problems(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkpoint_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    limits: Limits | None = None,
) -> DataFrame:
    """Maintain ``threshold_problems``, opening a problem on breach and closing it on recovery."""
    job = StreamJob(spark, source, output, checkpoint_dir, trigger)
    table = VersionedTable(
        spark, f"{job.output}/threshold_problems", [*SERIES_KEY, "start_clock"]
    )
    state = BatchStateTable(spark, f"{job.progress}/first_breaches")
    limits = limits or DEFAULT_LIMITS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        problems_df = flag_to_periods(
            state.prepend_to(batch_df, batch_id), SERIES_KEY, "breached"
        )
        with cached(problems_df):
            table.upsert(
                problems_df.where(
                    F.coalesce("end_clock", "start_clock") >= bounds(batch_df)[0]
                )
            )
            first_breach_columns = [
                F.col("start_clock").alias("clock"),
                F.lit(True).alias("breached"),
            ]
            state.save(
                problems_df.where("end_clock IS NULL").select(
                    *SERIES_KEY, *first_breach_columns
                ),
                batch_id,
            )
        table.remove_superseded()

    numeric_df = (
        _select_accepted_samples(deduplicate_with_watermark(job, "value_num"))
        .where(has_limit(limits))
        .dropna()
    )
    job.for_each_batch(
        check_limits(numeric_df, limits).select(*SAMPLE_KEY, "breached"), process_batch
    )
    return table.read_or_empty(_PERIOD_SCHEMA)
