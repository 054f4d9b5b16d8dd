"""Lock conflicts per snapshot and aggregated over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join, bloom_prefilter
from fleetlens.operators.ordered import look_ahead, nearest, total
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

# The composite key that identifies a locked object. Columns that do not apply are null.
LOCK_IDENTITY = (
    "locktype",
    "database",
    "relation",
    "page",
    "tuple",
    "virtualxid",
    "transactionid",
    "classid",
    "objid",
    "objsubid",
)
LOCKED_OBJECT_KEY = (*SNAPSHOT_KEY, "target")

# Maps each session column in the blocking report to its (blocked, blocking) aliases.
PAIR_COLUMNS = {
    "pid": ("blocked_pid", "blocking_pid"),
    "usename": ("blocked_user", "blocking_user"),
    "client_addr": ("blocked_client_addr", "blocking_user_addr"),
    "client_hostname": ("blocked_client_hostname", "blocking_client_hostname"),
    "client_port": ("blocked_client_port", "blocking_client_port"),
    "application_name": ("blocked_application_name", "blocking_application_name"),
    "wait_event_type": ("blocked_wait_event_type", "blocking_wait_event_type"),
    "wait_event": ("blocked_wait_event", "blocking_wait_event"),
    "query": ("blocked_statement", "current_statement_in_blocking_process"),
    "xact_start": ("blocked_xact_start", "blocking_xact_start"),
}


def _is_waiting() -> Column:
    return ~F.col("granted") & F.col("pid").isNotNull()


def _select_lock_requests(locks: DataFrame) -> DataFrame:
    return locks.where(F.col("pid").isNotNull()).select(
        *SNAPSHOT_KEY,
        F.struct(*LOCK_IDENTITY).alias("target"),
        "pid",
        "mode",
        "granted"
    )


def get_awaited_objects(locks: DataFrame) -> DataFrame:
    """Return the target object of each waiting lock request."""
    return _select_lock_requests(locks).where(_is_waiting()).select(*LOCKED_OBJECT_KEY)


def _prefilter_contended_locks(
    locks: DataFrame, awaited: DataFrame, awaited_count: int
) -> DataFrame:
    return bloom_prefilter(
        _select_lock_requests(locks), awaited, LOCKED_OBJECT_KEY, awaited_count
    )


def filter_contended_locks(
    locks: DataFrame, awaited: DataFrame | None = None
) -> DataFrame:
    """Keep lock requests on objects that some process waits for, with the object as ``target``.

    Most locks are uncontended, so this reduces the data before any further processing.
    Passing a materialized :func:`get_awaited_objects` as ``awaited`` saves three ``locks`` scans.
    """
    if awaited is None:
        awaited = get_awaited_objects(locks)
    candidates = _prefilter_contended_locks(locks, awaited, awaited.count())
    return lookup_join(
        candidates,
        awaited.distinct().hint("shuffle_hash"),
        LOCKED_OBJECT_KEY,
        "left_semi",
    )


def join_sessions_to_locks(
    locks: DataFrame, sessions: DataFrame, all_contended: bool = False
) -> DataFrame:
    """Join each row of ``sessions`` to the distinct contended locks of its process.

    Most sessions have none and are filtered out before the shuffle. Set ``all_contended`` to skip
    refiltering when ``locks`` contains only rows that passed :func:`filter_contended_locks`.
    """
    awaited = get_awaited_objects(locks)
    process_key = [*SNAPSHOT_KEY, "pid"]
    awaited_count = awaited.count()
    if all_contended:
        candidates = contended_locks = _select_lock_requests(locks)
    else:
        candidates = _prefilter_contended_locks(locks, awaited, awaited_count)
        contended_locks = filter_contended_locks(locks)
    candidate_sessions = bloom_prefilter(
        sessions, candidates, process_key, awaited_count
    )
    return lookup_join(
        candidate_sessions, contended_locks.distinct().hint("shuffle_hash"), process_key
    )


def summarize_lock_requests(locks: DataFrame) -> DataFrame:
    """Aggregate lock requests to one row per contended object and process.

    ``holds`` is true if the process holds the object; ``blockers`` counts the others blocking it.
    """
    requests = optimization_barrier(
        filter_contended_locks(locks)
        .groupBy(*LOCKED_OBJECT_KEY, "pid")
        .agg(F.max("granted").alias("holds"), (~F.min("granted")).alias("waits"))
    )
    holder_counts = (
        requests.where("holds")
        .groupBy(*LOCKED_OBJECT_KEY)
        .agg(F.count("*").alias("holders"))
    )
    other_holders = F.col("holders") - F.col("holds").cast("int")
    blockers = F.when(F.col("waits"), other_holders).otherwise(0).alias("blockers")
    return lookup_join(requests, holder_counts, LOCKED_OBJECT_KEY).select(
        *LOCKED_OBJECT_KEY, "pid", "holds", blockers
    )


def find_blocking_pairs(
    locks: DataFrame,
    sessions: DataFrame,
    granted_only: bool = False,
    all_contended: bool = False,
) -> DataFrame:
    """Pair each waiting lock with other processes' locks on the same object, with both sessions.

    The other lock need not be granted, so two waiters list each other unless ``granted_only``.
    :func:`join_sessions_to_locks` runs before the self-join, so sessions are read only once.
    """
    session_details = sessions.select(*SNAPSHOT_KEY, *PAIR_COLUMNS)
    session_locks = optimization_barrier(
        join_sessions_to_locks(locks, session_details, all_contended).distinct()
    )

    def select_side(df: DataFrame, side_index: int) -> DataFrame:
        aliased_columns = [
            F.col(name).alias(aliases[side_index])
            for name, aliases in PAIR_COLUMNS.items()
        ]
        return df.select(*LOCKED_OBJECT_KEY, *aliased_columns)

    blocked = select_side(session_locks.where(~F.col("granted")), 0)
    blocking = select_side(
        session_locks.where("granted") if granted_only else session_locks, 1
    )
    pairs = blocked.join(blocking.hint("merge"), list(LOCKED_OBJECT_KEY))
    return pairs.where(F.col("blocked_pid") != F.col("blocking_pid")).drop("target")


def find_hotspots(locks: DataFrame) -> DataFrame:
    """Count conflicts per host, lock type and relation without materializing the blocking pairs."""
    hotspot_key = ("host", "locktype", "database", "relation")
    return (
        summarize_lock_requests(locks)
        .where(F.col("blockers") > 0)
        .select("*", "target.*")
        .groupBy(*hotspot_key, "clock")
        .agg(
            F.sum("blockers").alias("conflicts"),
            F.count_distinct("pid").alias("waiters"),
        )
        .groupBy(*hotspot_key)
        .agg(
            F.sum("conflicts").alias("conflicts"),
            F.count("*").alias("snapshots"),
            F.max("waiters").alias("max_waiters"),
            F.max("clock").alias("last_clock"),
        )
    )


def find_wait_episodes(locks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots of a host in which the same process waits for a lock.

    Uses gaps and islands: within a run, the counts of the host's later snapshots and the process's
    later waits decrease together, so their constant difference identifies the run.
    """
    snapshots = (
        locks.select(*SNAPSHOT_KEY).union(sessions.select(*SNAPSHOT_KEY)).distinct()
    )
    snapshots = look_ahead(
        snapshots,
        ["host"],
        later_snapshots=total(F.lit(1)),
        next_clock=nearest("clock"),
    )
    waits = locks.where(_is_waiting()).select(*SNAPSHOT_KEY, "pid").distinct()
    waits = look_ahead(waits, ["host", "pid"], later_waits=total(F.lit(1)))
    run_id = F.zeroifnull("later_snapshots") - F.zeroifnull("later_waits")
    return (
        lookup_join(waits, snapshots, SNAPSHOT_KEY)
        .groupBy("host", "pid", run_id.alias("run"))
        .agg(
            F.min("clock").alias("start_clock"),
            F.max("clock").alias("last_clock"),
            F.max_by("next_clock", "clock").alias("end_clock"),
            F.count("*").alias("snapshots"),
        )
        .drop("run")
    )


def blocked_sessions(
    spark: SparkSession,
    source: str,
    granted_only: bool = False,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """List blocking pairs per snapshot; ``granted_only`` keeps only blockers that hold the lock."""
    locks = read_table(spark, source, "lock_snapshots", host, start, end)
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    return find_blocking_pairs(locks, sessions, granted_only)


def lock_hotspots(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Find the relations and lock types where sessions are blocked by a lock holder."""
    locks = read_table(spark, source, "lock_snapshots", host, start, end)
    return find_hotspots(locks)


def lock_wait_episodes(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Report how many consecutive snapshots each process spent waiting for a lock."""
    locks = read_table(spark, source, "lock_snapshots", host, start, end)
    sessions = read_table(spark, source, "session_snapshots", host, start, end)
    return find_wait_episodes(locks, sessions)
