"""Collectors that convert session snapshots into history samples."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.statements import is_work_statement
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.packing import json_array, pack_json, unpack_json
from fleetlens.operators.partitions import repartition_for_reuse, estimate_task_count
from fleetlens.operators.ranking import first_row
from fleetlens.operators.timeframes import bounds, filter_time_range
from fleetlens.plans.catalog.filing import add_missing_items, append_item_history
from fleetlens.plans.catalog.items import Catalog
from fleetlens.plans.locks.conflicts import find_blocking_pairs
from fleetlens.plans.panels.pairing import APPLICATION
from fleetlens.plans.sessions import reports
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import (
    to_samples,
    union_metrics,
    store_metric,
    store_report,
    write_samples,
)
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY, VALUE_COLUMNS

# The item keys under which the collectors store their samples.
WAIT_QUERIES_KEY = "pgsql.pg_stat_activity.wait_queries[]"
ACTIVE_KEY = "pgsql.pg_stat_activity.active[]"
CONNECTIONS_KEY = "pgsql.pg_stat_activity.conn_count[]"
LOCKED_KEY = "pgsql.pg_stat_activity.locked[]"
DUMP_KEY = "pgsql.pg_stat_activity.dump[]"
FULL_DUMP_KEY = "pgsql.pg_stat_activity.full_dump[]"
SESSION_COUNT_KEY = "pgsql.pg_stat_activity.sessions[]"
STATEMENT_SERIES_PREFIX = "pgsql.activity."

REPORT_KEYS = (WAIT_QUERIES_KEY, ACTIVE_KEY, CONNECTIONS_KEY, LOCKED_KEY)

DUMP_SCHEMA = "datname string, duration double, query string"

# A user-defined metric: a transform of the snapshots, or SQL that reads them as ``{snapshots}``.
Metric = Callable[[DataFrame], DataFrame] | str


def pack_session_reports(
    sessions: DataFrame,
    locks: DataFrame,
    num_tasks: int | None = None,
    all_contended: bool = False,
) -> DataFrame:
    """Serialize the four session reports as samples, with one JSON array per report and snapshot.

    Pass ``num_tasks`` to avoid recounting the sessions. Set ``all_contended`` if ``locks`` has
    already been filtered to contended locks.
    """
    num_tasks = num_tasks or estimate_task_count(sessions)
    sessions = repartition_for_reuse(sessions, SNAPSHOT_KEY, num_tasks)
    waits = json_array(
        [reports.runtime(), *reports.WAIT_DETAIL_COLUMNS],
        reports.LONGEST_FIRST_ORDER,
        reports.is_busy(),
    )
    active = json_array(
        sessions.drop(*SNAPSHOT_KEY).columns, ["pid"], reports.is_busy()
    )
    connections = pack_json(reports.count_connections(sessions)).hint("merge")
    pairs = find_blocking_pairs(locks, sessions, all_contended=all_contended)
    pairs = pairs.repartition(num_tasks, *SNAPSHOT_KEY)
    locked = pack_json(pairs, ["blocked_pid", "blocking_pid"]).hint("merge")
    # All three inputs are co-partitioned by snapshot key, so the joins need no shuffle.
    joined_reports = (
        sessions.groupBy(*SNAPSHOT_KEY)
        .agg(waits.alias("waits"), active.alias("active"))
        .join(
            connections.withColumnRenamed("value_text", "connections"),
            list(SNAPSHOT_KEY),
            "left",
        )
        .join(
            locked.withColumnRenamed("value_text", "locked"), list(SNAPSHOT_KEY), "left"
        )
    )
    payloads = F.array(
        "waits", "active", "connections", F.coalesce("locked", F.lit("[]"))
    )
    keyed_payloads = F.explode(F.map_from_arrays(F.lit(list(REPORT_KEYS)), payloads))
    samples = joined_reports.select(
        *SNAPSHOT_KEY, keyed_payloads.alias("item_key", "value_text")
    )
    return to_samples(samples, F.col("item_key"))


def pack_activity_dump(sessions: DataFrame) -> DataFrame:
    """Serialize each snapshot's sessions as a JSON array.

    Only sessions whose current or last query is a workload statement are included.
    """
    fields = ["datname", reports.runtime().alias("duration"), "query"]
    dump = json_array(fields, ["pid"], is_work_statement(), ascii_only=True)
    return sessions.groupBy(*SNAPSHOT_KEY).agg(dump.alias("value_text"))


def build_statement_series(sessions: DataFrame) -> DataFrame:
    """Build query text and total duration samples per snapshot and statement, keyed by its MD5."""
    statements = optimization_barrier(
        reports.group_by_statement(sessions)
        .groupBy(*SNAPSHOT_KEY, "id", F.col("query").alias("value_text"))
        .agg(F.sum("duration").alias("value_num"))
    )

    def build_series(name: str, value_col: str) -> DataFrame:
        item_key = F.concat(
            F.lit(f"{STATEMENT_SERIES_PREFIX}{name}["), "id", F.lit("]")
        )
        return to_samples(
            statements.select(*SNAPSHOT_KEY, "id", value_col).dropna(), item_key
        )

    return build_series("query", "value_text").unionByName(
        build_series("duration", "value_num")
    )


def describe_payloads(samples: DataFrame) -> DataFrame:
    """Return each stored JSON array as ``payload``, with its length as ``entries``."""
    entries = F.json_array_length("value_text").cast("long").alias("entries")
    return samples.select(
        *SNAPSHOT_KEY, "item_key", entries, F.col("value_text").alias("payload")
    )


def evaluate_metrics(snapshots: DataFrame, metrics: Mapping[str, Metric]) -> DataFrame:
    """Evaluate user-defined metrics, keyed by item key, and return their results as samples.

    Each must return ``host``, ``clock`` and ``value_num`` or ``value_text``.
    """
    results = {}
    for key, metric in metrics.items():
        if isinstance(metric, str):
            result = snapshots.sparkSession.sql(metric, snapshots=snapshots)
        else:
            result = metric(snapshots)
        columns = set(result.columns)
        if not columns.issuperset(SNAPSHOT_KEY) or columns.isdisjoint(VALUE_COLUMNS):
            raise ValueError(
                f"Metric {key} must return host, clock and value_num or value_text, "
                f"but returns {result.columns}"
            )
        results[key] = result
    return union_metrics(results)


def idle_in_transaction_metric(sessions: DataFrame) -> DataFrame:
    """Count the idle-in-transaction sessions in each snapshot."""
    return reports.count_sessions(
        sessions, reports.is_idle_in_transaction(), "value_num"
    )


def oldest_query_metric(sessions: DataFrame) -> DataFrame:
    """Return the text of the longest-running active statement in each snapshot."""
    running = sessions.where(reports.is_active()).dropna(
        subset=["query", "query_start"]
    )
    oldest = first_row(running, SNAPSHOT_KEY, ["query_start", "pid"])
    return oldest.select(*SNAPSHOT_KEY, F.col("query").alias("value_text"))


DEFAULT_METRICS = {
    "custom.idle_in_transaction[]": idle_in_transaction_metric,
    "custom.oldest_query[]": oldest_query_metric,
}


def collect_session_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    log: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store four JSON reports per snapshot: waits, active sessions, connections and locks.

    If ``log`` is set, the samples are also written to that directory as JSON Lines.
    """
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    locks = read_table(spark, source, "lock_snapshots", host, start, end)
    history = write_samples(
        pack_session_reports(sessions, locks), output, log, regroup=False
    )
    return describe_payloads(history.where(F.col("item_key").isin(*REPORT_KEYS)))


def collect_activity_dump(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    by_item: bool = False,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store each snapshot's workload statements as a JSON sample for the activity panels.

    If ``by_item`` is set, the dumps are also appended to the item history, which the panels read.
    Returns the stored objects; an empty array produces one row with ``entries`` set to 0.
    """
    output = resolve_output_folder(spark, output)
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    stored = store_metric(pack_activity_dump(sessions), DUMP_KEY, output)
    if by_item:
        dumps = to_samples(filter_time_range(stored, *bounds(sessions)), DUMP_KEY)
        append_item_history(dumps, Catalog.read(spark, source), output)
    return unpack_json(stored, StructType.fromDDL(DUMP_SCHEMA), keep_empty=True).drop(
        "pos"
    )


def activity_full_dump(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store all sessions per snapshot as one JSON array of numbered, primitive-typed records."""
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    range_partitioned = sessions.repartitionByRange(
        estimate_task_count(sessions), "clock", "host"
    )
    records = reports.to_primitive_records(range_partitioned)
    return store_report(
        records, FULL_DUMP_KEY, output, order=["id"], regroup=False
    ).drop("pos")


def collect_session_count(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store the session count per snapshot, excluding background processes with a null state."""
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    counts = reports.count_sessions(sessions, F.col("state").isNotNull(), "value_num")
    stored = store_metric(counts, SESSION_COUNT_KEY, output)
    return stored.select(
        *SNAPSHOT_KEY, "item_key", F.col("value_num").cast("long").alias("sessions")
    )


def collect_statement_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store query text and duration series per statement, and append them to the item history.

    Missing catalog items are created so that both the tag and application panels find the series.
    """
    output = resolve_output_folder(spark, output)
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    samples = build_statement_series(sessions)
    stored = write_samples(samples, output).where(
        F.col("item_key").startswith(STATEMENT_SERIES_PREFIX)
    )
    batch_samples = filter_time_range(stored, *bounds(sessions)).select(
        *samples.columns
    )
    catalog = add_missing_items(
        batch_samples, Catalog.read(spark, source), APPLICATION, output
    )
    append_item_history(batch_samples, catalog, output)
    return stored.select(*samples.columns)


def custom_metric(
    spark: SparkSession, source: str, metrics: Mapping[str, Metric] | None = None
) -> DataFrame:
    """Evaluate user-defined metrics over the session snapshots and return named sample series."""
    sessions = read_table(spark, source, "session_snapshots")
    return evaluate_metrics(sessions, metrics or DEFAULT_METRICS)
