"""Per-snapshot session reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MICROS, age_micros, age_seconds, format_utc
from fleetlens.functions.columns import ColumnOrName
from fleetlens.functions.statements import lacks_control_prefix
from fleetlens.operators.ranking import with_row_number
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

TIMESTAMPS = ("backend_start", "xact_start", "query_start", "state_change")
LONGEST_FIRST_ORDER = ("query_start", "pid")
WAIT_DETAIL_COLUMNS = ("datname", "usename", "wait_event", "wait_event_type", "query")


def deduplicate_sessions(sessions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate sessions per snapshot, keeping only keys and ``columns`` to cut shuffle size."""
    return sessions.select(*SNAPSHOT_KEY, "pid", *columns).distinct()


def is_busy() -> Column:
    """Return whether a session is in a non-idle state, including ``idle in transaction``."""
    return F.col("state") != "idle"


def is_active() -> Column:
    """Return whether a session is running a statement."""
    return F.col("state") == "active"


def is_idle_in_transaction() -> Column:
    """Return whether a session is idle in an open transaction, including an aborted one."""
    return F.col("state").startswith("idle in transaction")


def count_sessions(
    sessions: DataFrame, condition: Column, output_column: str
) -> DataFrame:
    """Count the sessions matching ``condition`` per snapshot, returning 0 if none match."""
    session_count = F.count_distinct(F.when(condition, F.col("pid")))
    return sessions.groupBy(*SNAPSHOT_KEY).agg(session_count.alias(output_column))


def runtime() -> Column:
    """Return the seconds between statement start and snapshot time, aliased as ``runtime``."""
    return age_seconds("query_start").alias("runtime")


def get_running_statements(sessions: DataFrame) -> DataFrame:
    """Rank each snapshot's non-idle sessions by descending runtime, nulls first."""
    running = deduplicate_sessions(
        sessions.where(is_busy()), "query_start", *WAIT_DETAIL_COLUMNS
    )
    ranked = with_row_number(running, SNAPSHOT_KEY, LONGEST_FIRST_ORDER)
    return ranked.select(*SNAPSHOT_KEY, "pos", runtime(), *WAIT_DETAIL_COLUMNS)


def get_non_idle_sessions(sessions: DataFrame) -> DataFrame:
    """Return deduplicated non-idle sessions with all columns."""
    return sessions.where(is_busy()).distinct()


def count_connections(sessions: DataFrame) -> DataFrame:
    """Count each snapshot's sessions by database, user and state, ranked by descending count."""
    group_key = ("datname", "usename", "state")
    counts = sessions.groupBy(*SNAPSHOT_KEY, *group_key).agg(
        F.count_distinct("pid").alias("count")
    )
    ranked = with_row_number(
        counts, SNAPSHOT_KEY, [F.desc("count"), *map(F.asc_nulls_last, group_key)]
    )
    return ranked.select(*SNAPSHOT_KEY, "pos", *group_key, "count")


def group_by_statement(sessions: DataFrame) -> DataFrame:
    """Aggregate session count and total runtime by statement, using its MD5 hash as ``id``."""
    group_key = ("datname", "application_name", "state", "query")
    duration = (
        F.sum(age_micros("query_start").cast("decimal(20,0)")).cast("double") / MICROS
    )
    return (
        deduplicate_sessions(
            sessions.where(lacks_control_prefix()), *group_key, "query_start"
        )
        .groupBy(*SNAPSHOT_KEY, *group_key)
        .agg(duration.alias("duration"), F.count("*").alias("count"))
        .select(
            *SNAPSHOT_KEY, F.md5("query").alias("id"), *group_key, "duration", "count"
        )
    )


def to_primitive_records(sessions: DataFrame) -> DataFrame:
    """Convert sessions to numeric and string columns, with a 1-based ``id`` ordered by ``pid``."""
    numbered = with_row_number(sessions.distinct(), SNAPSHOT_KEY, ["pid"], "id")
    detail_columns = sessions.drop(*SNAPSHOT_KEY).columns
    formatted_timestamps = {name: format_utc(name) for name in TIMESTAMPS}
    return numbered.withColumns(formatted_timestamps).select(
        *SNAPSHOT_KEY, "id", *detail_columns
    )


def wait_queries(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """List each snapshot's non-idle statements with runtime and wait event, longest first."""
    return get_running_statements(
        read_table(spark, source, "session_snapshots", host, start, end)
    )


def active_sessions(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """List each snapshot's non-idle sessions with all columns."""
    return get_non_idle_sessions(
        read_table(spark, source, "session_snapshots", host, start, end)
    )


def connection_counts(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Count each snapshot's connections by database, user and state to break down pool usage."""
    return count_connections(
        read_table(spark, source, "session_snapshots", host, start, end)
    )


def query_groups(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Group each snapshot's sessions by statement to find statements with high concurrency."""
    return group_by_statement(
        read_table(spark, source, "session_snapshots", host, start, end)
    )
