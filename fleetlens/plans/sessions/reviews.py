"""End-to-end reports that load landed snapshots and then query the loaded tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import HOUR, floor_to_bucket
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.timeframes import resolve_as_of, filter_time_range
from fleetlens.plans.catalog.filing import COLLECTED_SEQ, append_item_history
from fleetlens.plans.catalog.items import Catalog
from fleetlens.plans.locks.conflicts import LOCKED_OBJECT_KEY, join_sessions_to_locks
from fleetlens.plans.panels.dumps import (
    ACTIVITY_DUMP,
    LOOK_BACK,
    get_latest_dumps,
    rank_activity,
)
from fleetlens.plans.sessions.collectors import DUMP_KEY, pack_activity_dump
from fleetlens.plans.sessions.loading import load_tables
from fleetlens.plans.sessions.reports import is_busy, runtime
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import to_samples
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY


def count_blocked(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count sessions per snapshot waiting on an object that another session locks or waits for.

    Aggregates by locked object to avoid generating session pairs.
    """
    session_locks = optimization_barrier(
        join_sessions_to_locks(locks, sessions.select(*SNAPSHOT_KEY, "pid"))
    )
    locked_objects = session_locks.groupBy(*LOCKED_OBJECT_KEY).agg(
        (F.min("pid") < F.max("pid")).alias("shared")
    )
    shared_objects = locked_objects.where("shared").hint("merge")
    lock_waits = lookup_join(
        session_locks.where("NOT granted"),
        shared_objects,
        LOCKED_OBJECT_KEY,
        "left_semi",
    )
    return lock_waits.groupBy(*SNAPSHOT_KEY).agg(
        F.count_distinct("pid").alias("blocked")
    )


def summarize_hourly_peaks(sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """Return each host's hourly peaks and longest statement. ``sessions`` must be deduplicated."""
    candidate = F.struct((-runtime()).alias("rank"), "clock", "pid", runtime(), "query")
    longest = F.min(F.when(is_busy() & runtime().isNotNull(), candidate)).alias(
        "longest"
    )
    snapshot_stats = sessions.groupBy(*SNAPSHOT_KEY).agg(
        F.count_if(is_busy()).alias("running"), longest
    )
    blocked_sort_key = F.when(
        F.col("blocked") > 0, F.struct((-F.col("blocked")).alias("rank"), "clock")
    )
    return (
        snapshot_stats.join(count_blocked(locks, sessions), list(SNAPSHOT_KEY), "left")
        .groupBy("host", floor_to_bucket("clock", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("snapshots"),
            F.max("running").alias("peak_running"),
            F.zeroifnull(F.max("blocked")).alias("peak_blocked"),
            F.min(blocked_sort_key)["clock"].alias("worst_clock"),
            F.min("longest")["runtime"].alias("longest_runtime"),
            F.min("longest")["query"].alias("longest_query"),
        )
    )


def host_activity_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Load snapshots and report hourly activity and lock contention for each registered host."""
    output = resolve_output_folder(spark, output)
    tables = ("session_snapshots", "lock_snapshots")
    source_tables = {
        table: read_table(spark, source, table, host, start, end) for table in tables
    }
    load_tables(source_tables, read_table(spark, source, "monitored_hosts"), output)
    return summarize_hourly_peaks(
        *[read_table(spark, output, table, host, start, end) for table in tables]
    )


def longest_statements_now(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
) -> DataFrame:
    """Build the panel of each host's current longest-running statements from raw sessions.

    Sessions are loaded, serialized as dumps and appended to the item history alongside the server's
    own dumps. ``origin`` is ``collected`` if a host's latest dump was generated by this job, or
    ``stored`` if it already existed.
    """
    output = resolve_output_folder(spark, output)
    table = "session_snapshots"
    catalog = Catalog.read(spark, source)
    load_tables({table: read_table(spark, source, table)}, catalog.hosts, output)
    dumps = to_samples(pack_activity_dump(read_table(spark, output, table)), DUMP_KEY)
    max_appended_clock = append_item_history(
        dumps, catalog.where(F.col("item_key") == DUMP_KEY), output
    )
    history = read_table(spark, f"{source},{output}", "item_history")
    # The history is at least as recent as the dumps just appended, so older files can be skipped.
    as_of = resolve_as_of(filter_time_range(history, max_appended_clock), as_of)
    latest_dumps = get_latest_dumps(
        history, catalog.on_host(host), ACTIVITY_DUMP, as_of, look_back
    )
    origin = F.when(F.col("seq") == COLLECTED_SEQ, "collected").otherwise("stored")
    return rank_activity(latest_dumps, extra=[origin.alias("origin")])
