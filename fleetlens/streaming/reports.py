"""Streaming job for the snapshot collectors."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import day_of
from fleetlens.operators.joins import lookup_join, union_all
from fleetlens.operators.packing import pack_json
from fleetlens.operators.partitions import repartition_for_reuse, estimate_task_count
from fleetlens.operators.timeframes import bounds, filter_time_range
from fleetlens.plans.locks.conflicts import get_awaited_objects, filter_contended_locks
from fleetlens.plans.sessions import collectors
from fleetlens.plans.sessions.loading import SNAPSHOT_TABLES
from fleetlens.plans.sessions.reports import to_primitive_records
from fleetlens.plans.statements import reports as statements
from fleetlens.session import materialize, run_together
from fleetlens.sinks.appending import append_new, read_appended
from fleetlens.sinks.history import union_metrics, read_samples, write_samples
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.streaming.runner import TriggerConfig, StreamJob

REPORT_KEYS = (*collectors.REPORT_KEYS, collectors.DUMP_KEY, statements.DUMP_KEY)
EXTENDED_KEYS = (
    collectors.FULL_DUMP_KEY,
    statements.WHOLE_NUMBER_DUMP_KEY,
    statements.SLOWEST_KEY,
)


def pack_all_reports(
    sessions: DataFrame,
    locks: DataFrame,
    stats: DataFrame,
    extended: bool = False,
    num_tasks: int | None = None,
    all_contended: bool = False,
) -> DataFrame:
    """Build the samples for the session, activity and statement collectors.

    ``num_tasks`` and ``all_contended`` are passed to :func:`collectors.pack_session_reports`.
    """
    num_tasks = num_tasks or estimate_task_count(sessions)
    reports = collectors.pack_session_reports(sessions, locks, num_tasks, all_contended)
    # Match the session reports' partitioning so that Spark reuses their shuffle for the dumps.
    sessions = repartition_for_reuse(sessions, SNAPSHOT_KEY, num_tasks)
    stats = repartition_for_reuse(stats, SNAPSHOT_KEY, estimate_task_count(stats))
    dumps = {
        collectors.DUMP_KEY: collectors.pack_activity_dump(sessions),
        statements.DUMP_KEY: pack_json(statements.rank_by_total_time(stats)),
    }
    if extended:
        dumps |= {
            collectors.FULL_DUMP_KEY: pack_json(to_primitive_records(sessions), ["id"]),
            statements.WHOLE_NUMBER_DUMP_KEY: pack_json(
                statements.rank_in_whole_numbers(stats)
            ),
            statements.SLOWEST_KEY: pack_json(
                statements.rank_by_mean_time(stats), snapshots=stats
            ),
        }
    return reports.unionByName(union_metrics(dumps))


def stream_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    progress: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    extended: bool = False,
) -> DataFrame:
    """Build the reports for each incoming snapshot and append them to the history.

    Each snapshot must arrive as one file per table, with its locks no later than its sessions.
    Locks that arrive early are buffered indefinitely in a table partitioned by day. Snapshots may
    arrive out of order, and redelivered snapshots add no rows. ``extended`` also stores the full
    session dump and the integer-valued and slowest-statement rankings.
    """
    job = StreamJob(spark, source, output, progress, trigger_config)
    # Locks are not rate-limited, so they cannot lag behind the sessions they arrived with.
    streams = {
        table: job.read(table, paced=table != "lock_snapshots")
        for table in SNAPSHOT_TABLES
    }
    early_locks_path = f"{job.progress}/early_locks"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        sessions, locks, stats = [
            batch_df.where(F.col("table") == table).select(stream.columns)
            for table, stream in streams.items()
        ]
        # Materialize these: each is used three times and is much smaller than its source table.
        snapshots = materialize(sessions.groupBy(*SNAPSHOT_KEY).count())
        awaited_objects = materialize(get_awaited_objects(locks))
        locks = (
            filter_contended_locks(locks, awaited_objects)
            .select("*", "target.*")
            .drop("target")
        )
        locks = materialize(locks.withColumn("day", day_of()))
        unmatched_locks = lookup_join(
            locks, snapshots.hint("merge"), SNAPSHOT_KEY, "left_anti"
        )
        buffered_locks = filter_time_range(
            read_appended(spark, early_locks_path, locks.schema), *bounds(snapshots)
        )
        num_tasks = estimate_task_count(snapshots, weight="count")
        samples = pack_all_reports(
            sessions,
            locks.unionByName(buffered_locks),
            stats,
            extended,
            num_tasks,
            all_contended=True,
        )
        run_together(
            spark,
            partial(write_samples, samples, job.output, regroup=False),
            partial(
                append_new,
                unmatched_locks.distinct(),
                early_locks_path,
                unmatched_locks.columns,
                ["day"],
            ),
        )

    tagged_streams = [
        stream.withColumn("table", F.lit(table)) for table, stream in streams.items()
    ]
    job.for_each_batch(union_all(tagged_streams), process_batch)
    history = read_samples(spark, job.output)
    item_keys = REPORT_KEYS + EXTENDED_KEYS if extended else REPORT_KEYS
    return collectors.describe_payloads(
        history.where(F.col("item_key").isin(*item_keys))
    )
