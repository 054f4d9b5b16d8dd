"""Blocking chains and deadlocks in the lock wait-for graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import graphs
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join
from fleetlens.plans.locks.conflicts import summarize_lock_requests
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY


def build_wait_graph(locks: DataFrame) -> DataFrame:
    """Build per-snapshot edges from waiting processes to objects and from objects to holders.

    Routing through an object node needs one edge per lock, whereas direct edges would need one per
    waiter-holder pair. Process nodes are pids cast to strings, and object nodes are JSON.
    """
    process_node = F.col("pid").cast("string")
    object_node = F.to_json("target")
    wait_edge = F.when(
        F.col("blockers") > 0,
        F.struct(process_node.alias("src"), object_node.alias("dst")),
    )
    hold_edge = F.when(
        F.col("holds"), F.struct(object_node.alias("src"), process_node.alias("dst"))
    )
    return summarize_lock_requests(locks).select(
        *SNAPSHOT_KEY, F.inline(F.array_compact(F.array(wait_edge, hold_edge)))
    )


def find_root_blockers(locks: DataFrame) -> DataFrame:
    """Return each waiting process with its root blockers and the chain depth to each."""
    paths = graphs.paths_to_sinks(build_wait_graph(locks), SNAPSHOT_KEY)
    return paths.select(
        *SNAPSHOT_KEY,
        F.col("src").try_cast("long").alias("pid"),
        F.col("dst").try_cast("long").alias("root_pid"),
        (F.col("hops") / 2).cast("int").alias("depth"),
    ).where(F.col("pid").isNotNull())


def find_deadlocks(locks: DataFrame) -> DataFrame:
    """Return each process in a wait cycle, with the lowest pid and size of its deadlock group."""
    group_key = [*SNAPSHOT_KEY, "component"]
    nodes = graphs.find_cycles(build_wait_graph(locks), SNAPSHOT_KEY)
    members = optimization_barrier(
        nodes.select(*group_key, F.col("node").try_cast("long").alias("pid")).dropna()
    )
    groups = members.groupBy(*group_key).agg(
        F.min("pid").alias("group_pid"), F.count("*").cast("int").alias("group_size")
    )
    deadlocks = groups.where(F.col("group_size") > 1).hint("merge")
    return lookup_join(members, deadlocks, group_key).drop("component")


def root_blockers(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Trace lock waits to the processes at the root of each blocking chain."""
    locks = read_table(spark, source, "lock_snapshots", host, start, end)
    return find_root_blockers(locks)


def deadlock_groups(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Find groups of deadlocked processes."""
    locks = read_table(spark, source, "lock_snapshots", host, start, end)
    return find_deadlocks(locks)
