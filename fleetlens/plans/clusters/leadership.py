"""Reconstruct each cluster's leadership history from its nodes' role callbacks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.intervals import (
    count_overlaps,
    end_clock_or_max,
    flag_to_periods,
)
from fleetlens.operators.ordered import look_back, total
from fleetlens.sources.landed import read_table

# A master holds the leader address after these callbacks and releases it after on_stop.
START_ACTIONS = ("on_start", "on_restart", "on_role_change")
STOP_ACTION = "on_stop"


def filter_scoped_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-empty ``scope`` (cluster name)."""
    return events.where(F.col("scope") != "")


def get_promotions(events: DataFrame) -> DataFrame:
    """Return the distinct ``scope``, ``host`` and ``clock`` of promotions to master."""
    is_promotion = (F.col("action") == "on_role_change") & (F.col("role") == "master")
    return (
        filter_scoped_events(events)
        .where(is_promotion)
        .select("scope", "host", "clock")
        .distinct()
    )


def get_leadership_changes(events: DataFrame) -> DataFrame:
    """Return the callbacks that set a host's leadership state, with the new state as ``leads``."""
    action, role = F.col("action"), F.col("role")
    is_leadership_event = action.isin(*START_ACTIONS, STOP_ACTION) & role.isin(
        "master", "replica"
    )
    is_leader = (role == "master") & (action != STOP_ACTION)
    changes = filter_scoped_events(events).where(is_leadership_event)
    return changes.select(
        "scope", "host", "clock", "event_id", is_leader.alias("leads")
    )


def build_leader_periods(events: DataFrame) -> DataFrame:
    """Build the periods in which each host led its cluster, excluding zero-length periods.

    Among callbacks with the same timestamp, only two things matter: whether any released
    leadership, which closes the previous period, and the state set by the last one.
    """
    deduplicated_changes = (
        get_leadership_changes(events)
        .groupBy("scope", "host", "clock", "leads")
        .agg(F.max("event_id").alias("event_id"))
    )
    periods = flag_to_periods(
        deduplicated_changes, ["scope", "host"], "leads", ["event_id"]
    )
    return periods.where(end_clock_or_max() > F.col("start_clock"))


def flag_split_brain(periods: DataFrame) -> DataFrame:
    """Add ``contested``: whether a leader period overlaps another host's in the same cluster."""
    with_overlaps = count_overlaps(periods, ["scope"])
    return with_overlaps.withColumn("contested", F.col("overlaps") > 0).drop("overlaps")


def find_leaderless_periods(periods: DataFrame) -> DataFrame:
    """Find periods in which a cluster has no leader, excluding the time before its first leader."""
    boundaries = periods.unpivot(
        "scope", ["start_clock", "end_clock"], "edge", "clock"
    ).dropna()
    net_change = F.sum(F.when(F.col("edge") == "start_clock", 1).otherwise(-1))
    deltas = boundaries.groupBy("scope", "clock").agg(net_change.alias("step"))
    running_counts = look_back(deltas, ["scope"], leaders_before=total("step"))
    is_leaderless = F.zeroifnull("leaders_before") + F.col("step") == 0
    return flag_to_periods(
        running_counts.withColumn("leaderless", is_leaderless), ["scope"], "leaderless"
    )


def leader_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Build a timeline of the hosts holding each cluster's leader address, flagging split brain."""
    return flag_split_brain(
        build_leader_periods(read_table(spark, source, "cluster_events"))
    )


def leaderless_periods(spark: SparkSession, source: str) -> DataFrame:
    """Find periods when a cluster could not accept writes because no host held its leader address."""
    return find_leaderless_periods(
        build_leader_periods(read_table(spark, source, "cluster_events"))
    )
