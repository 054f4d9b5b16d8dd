"""Audits of backup runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY, HOUR, day_of
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.intervals import covering_periods, end_clock_or_max
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import (
    greatest,
    join_as_of,
    look_ahead,
    look_back,
    total,
)
from fleetlens.operators.series import find_gaps
from fleetlens.operators.timeframes import bounds
from fleetlens.plans.clusters.leadership import (
    build_leader_periods,
    filter_scoped_events,
)
from fleetlens.session import materialize
from fleetlens.sources.landed import read_table

FULL, DIFFERENTIAL = "full", "diff"
SUNDAY = 1


def filter_backup_runs(events: DataFrame) -> DataFrame:
    """Filter events to backup runs, renaming ``action`` to ``backup_type``."""
    runs = filter_scoped_events(events).where(F.col("action").isin(FULL, DIFFERENTIAL))
    return runs.withColumnRenamed("action", "backup_type")


def audit_schedule(
    events: DataFrame, hour: int = 1, full_weekday: int = SUNDAY
) -> DataFrame:
    """Check the backup due in ``hour`` (UTC) for each cluster and day since its first event.

    A full backup is due on ``full_weekday`` (1 is Sunday) and a differential backup on other days.
    A full backup taken instead of a differential has the status ``fallback``.
    """
    events = filter_scoped_events(events)
    shifted_clock = F.col("clock") - hour * HOUR
    last_day = day_of(F.lit(bounds(events)[1] - hour * HOUR))
    schedule = (
        events.groupBy("scope")
        .agg(day_of(F.min(shifted_clock) + DAY - 1).alias("first_day"))
        .where(F.col("first_day") <= last_day)
        .select("scope", F.explode(F.sequence("first_day", last_day)).alias("day"))
    )
    success_flags = {
        backup_type: F.bool_or(
            F.col("succeeded") & (F.col("backup_type") == backup_type)
        ).alias(f"{backup_type}_made")
        for backup_type in (FULL, DIFFERENTIAL)
    }
    runs = (
        filter_backup_runs(events)
        .where(F.pmod(shifted_clock, F.lit(DAY)) < HOUR)
        .groupBy("scope", day_of(shifted_clock).alias("day"))
        .agg(
            F.count_distinct("host", "clock", "backup_type").alias("runs"),
            *success_flags.values(),
        )
    )
    is_full_due = F.dayofweek("day") == full_weekday
    status = (
        F.when(
            F.when(is_full_due, F.col("full_made")).otherwise(F.col("diff_made")), "ok"
        )
        .when(F.col("full_made"), "fallback")
        .when(F.col("runs") > 0, "failed")
        .otherwise("missed")
    )
    return schedule.join(runs, ["scope", "day"], "left").select(
        "scope",
        "day",
        F.when(is_full_due, FULL).otherwise(DIFFERENTIAL).alias("expected"),
        F.zeroifnull("runs").alias("runs"),
        status.alias("status"),
    )


def apply_retention(
    events: DataFrame, keep_full: int, keep_differential: int
) -> DataFrame:
    """Return each successful backup with its base full backup and retention status.

    A backup and its base have the same number of newer full backups, so a differential backup
    expires with its base without requiring a self-join.
    """
    backups = (
        filter_backup_runs(events)
        .where("succeeded")
        .select("scope", "clock", "backup_type")
    )
    is_full = F.col("backup_type") == FULL
    full_backup_clock = F.when(is_full, F.col("clock"))
    # On timestamp ties, sort the full backup first so it becomes the differential's base.
    order_by = ("clock", "is_differential")
    backups = backups.distinct().withColumn("is_differential", (~is_full).cast("int"))
    backups = look_back(
        backups, ["scope"], order_by, earlier_base=greatest(full_backup_clock)
    )
    backups = look_ahead(
        backups,
        ["scope"],
        order_by,
        newer_full=total(is_full.cast("int")),
        newer_differential=total("is_differential"),
    )
    base_clock = F.coalesce(full_backup_clock, "earlier_base")
    is_retained = (
        base_clock.isNotNull()
        & (F.zeroifnull("newer_full") < keep_full)
        & (is_full | (F.zeroifnull("newer_differential") < keep_differential))
    )
    status = F.when(is_retained, "kept").otherwise("expired").alias("status")
    return backups.select(
        "scope", "clock", "backup_type", base_clock.alias("base_clock"), status
    )


def find_non_leader_backups(events: DataFrame) -> DataFrame:
    """Find backups run on non-leader hosts, with the leader count and first leader at that time."""
    runs = (
        filter_backup_runs(events)
        .select("scope", "host", "clock", "backup_type")
        .distinct()
    )
    periods = materialize(build_leader_periods(events))
    leader_terms = periods.select(
        "scope",
        "host",
        F.col("start_clock").alias("clock"),
        end_clock_or_max().alias("leads_until"),
    )
    is_leader = (F.col("leads_until") > F.col("clock")).eqNullSafe(True)
    non_leader_runs = optimization_barrier(
        join_as_of(runs, leader_terms, ["scope", "host"])
        .where(~is_leader)
        .drop("leads_until")
    )
    active_leaders = covering_periods(
        non_leader_runs, periods, ["scope"], "host", bounds(filter_backup_runs(events))
    )
    leader_lookup = active_leaders.withColumnRenamed("host", "leader")
    return lookup_join(
        non_leader_runs, leader_lookup, ["scope", "clock"], "left"
    ).select(*runs.columns, F.zeroifnull("periods").alias("leaders"), "leader")


def find_backup_gaps(events: DataFrame, max_age: int) -> DataFrame:
    """Find periods in which a cluster's last successful backup was older than ``max_age``.

    Until a cluster has a successful backup, the age is measured from its first event.
    """
    first_seen = (
        filter_scoped_events(events).groupBy("scope").agg(F.min("clock").alias("clock"))
    )
    successful_backups = (
        filter_backup_runs(events).where("succeeded").select("scope", "clock")
    )
    return find_gaps(
        successful_backups.union(first_seen), ["scope"], max_age, bounds(events)[1]
    )


def backup_compliance(
    spark: SparkSession, source: str, hour: int = 1, full_weekday: int = SUNDAY
) -> DataFrame:
    """Audit each cluster's backup schedule: by default full on Sunday, otherwise differential."""
    return audit_schedule(
        read_table(spark, source, "cluster_events"), hour, full_weekday
    )


def backup_retention(
    spark: SparkSession, source: str, keep_full: int = 5, keep_differential: int = 30
) -> DataFrame:
    """Classify backups as kept or expired under the retention policy."""
    events = read_table(spark, source, "cluster_events")
    return apply_retention(events, keep_full, keep_differential)


def backups_off_leader(spark: SparkSession, source: str) -> DataFrame:
    """Find the backups that were taken on a host that was not its cluster's leader."""
    return find_non_leader_backups(read_table(spark, source, "cluster_events"))


def backup_gaps(
    spark: SparkSession, source: str, max_age: int = DAY + HOUR
) -> DataFrame:
    """Find periods that violate the nightly backup schedule's recovery point objective (RPO)."""
    return find_backup_gaps(read_table(spark, source, "cluster_events"), max_age)
