"""Audit promotions: identify the previous leader and check the new leader's eligibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE
from fleetlens.functions.documents import read_json, variant_as_type
from fleetlens.operators.fences import with_computed_once
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ordered import join_as_of, look_ahead, nearest
from fleetlens.operators.ranking import first_row
from fleetlens.plans.clusters.leadership import build_leader_periods, get_promotions
from fleetlens.plans.nodes.readiness import (
    CLUSTER_SCHEMA,
    MAX_LAG_BYTES,
    is_failover_candidate,
    is_synchronous,
)
from fleetlens.sources.landed import read_table


def with_previous_leader(promotions: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``old``: the latest leader period of another host that started before each promotion.

    This is the cluster's latest period, unless that belongs to the promoted host. As a fallback,
    each period also stores the most recent preceding period of a different host.
    """
    period = F.struct("host", "end_clock")
    # Order periods from newest to oldest, breaking ties by host.
    order_by = ("age", "host")
    with_age = periods.withColumn("age", -F.col("start_clock"))
    with_previous_period = look_ahead(
        with_age, ["scope"], order_by, previous=nearest(period)
    )
    outgoing_period = F.when(F.col("previous.host") != F.col("host"), F.col("previous"))
    with_earlier_leader = look_ahead(
        with_previous_period, ["scope"], order_by, earlier=nearest(outgoing_period)
    )
    leader_lookup = first_row(
        with_earlier_leader, ["scope", "start_clock"], ["host"]
    ).select(
        "scope",
        (F.col("start_clock") + 1).alias("clock"),
        period.alias("last"),
        F.coalesce(outgoing_period, "earlier").alias("other"),
    )
    previous_leader = F.when(
        F.col("last.host") != F.col("host"), F.col("last")
    ).otherwise(F.col("other"))
    return join_as_of(promotions, leader_lookup, ["scope"]).select(
        *promotions.columns, previous_leader.alias("old")
    )


def extract_replica_observations(polls: DataFrame, max_lag: int) -> DataFrame:
    """Return one row per replica listed in each poll, with its failover eligibility at the time."""
    members = read_json("cluster_json", CLUSTER_SCHEMA)["members"]
    parsed = with_computed_once(polls, members=members, sync_only=is_synchronous())
    eligible_members = F.filter(
        "members", lambda member: is_failover_candidate(member, max_lag)
    )
    candidates = F.transform(
        eligible_members, lambda member: variant_as_type(member["name"], "string")
    )
    name = variant_as_type("member.name", "string")
    role = F.col("member.role")
    return (
        with_computed_once(parsed, candidates=candidates)
        .select(
            "host",
            "clock",
            "candidates",
            F.posexplode("members").alias("place", "member"),
        )
        .where(role.isin("replica", "sync_standby"))
        .select(
            name.alias("host"),
            F.col("clock").alias("poll_clock"),
            F.col("host").alias("witness"),
            "place",
            variant_as_type("member.lag", "bigint").alias("lag_bytes"),
            (role == "sync_standby").alias("was_sync"),
            F.array_contains("candidates", name).alias("eligible"),
        )
    )


def audit_promotions(
    events: DataFrame, polls: DataFrame, max_age: int, max_lag: int
) -> DataFrame:
    """Return promotions with handover details and the host's last observation within ``max_age``."""
    promotions = get_promotions(events)
    observations = lookup_join(
        extract_replica_observations(polls, max_lag),
        promotions.select("host").distinct(),
        ["host"],
        "left_semi",
    )
    deduplicated_observations = first_row(
        observations, ["host", "poll_clock"], ["witness", "place"]
    ).select(
        "host",
        (F.col("poll_clock") + 1).alias("clock"),
        F.struct("poll_clock", "lag_bytes", "was_sync", "eligible").alias("seen"),
    )
    enriched_promotions = join_as_of(
        with_previous_leader(promotions, build_leader_periods(events)),
        deduplicated_observations,
        ["host"],
    )
    recent_observation = F.when(
        F.col("clock") - F.col("seen.poll_clock") <= max_age, F.col("seen")
    )
    verdict = F.when(recent_observation.isNull(), "unobserved").when(
        recent_observation["eligible"], "eligible"
    )
    return enriched_promotions.select(
        *promotions.columns,
        F.col("old.host").alias("old_leader"),
        (F.col("clock") - F.col("old.end_clock")).alias("handover_seconds"),
        *[
            recent_observation[name].alias(name)
            for name in ("poll_clock", "lag_bytes", "was_sync")
        ],
        verdict.otherwise("ineligible").alias("verdict"),
    )


def failover_audit(
    spark: SparkSession,
    source: str,
    max_age: int = 10 * MINUTE,
    max_lag: int = MAX_LAG_BYTES,
) -> DataFrame:
    """Report the previous leader, handover duration and replica eligibility for each promotion."""
    events = read_table(spark, source, "cluster_events")
    return audit_promotions(
        events, read_table(spark, source, "node_polls"), max_age, max_lag
    )
