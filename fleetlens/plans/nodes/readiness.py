"""Cluster failover readiness: failover candidates, configuration drift and node availability."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE, floor_to_bucket
from fleetlens.functions.columns import let
from fleetlens.functions.documents import read_json, variant_as_type
from fleetlens.functions.numbers import percent
from fleetlens.operators.fences import with_computed_once
from fleetlens.operators.ordered import look_ahead, nearest
from fleetlens.operators.ranking import latest_row
from fleetlens.operators.timeframes import resolve_as_of
from fleetlens.plans.nodes.health import evaluate_poll_health, parse_status
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

MAX_LAG_BYTES = 1_048_576

CLUSTER_SCHEMA = """struct<members: array<struct<
    name: variant, role: string, state: string, lag: variant, tags: struct<nofailover: variant>
>>>"""
CONFIG_SCHEMA = "struct<synchronous_mode: variant>"


def config_digest() -> Column:
    """Hash the configuration JSON to reduce shuffle size; null if there is no configuration."""
    return F.unhex(F.sha2("config_json", 256)).alias("config")


def is_synchronous() -> Column:
    """Return whether a poll's configuration enables synchronous replication."""
    mode = read_json("config_json", CONFIG_SCHEMA)["synchronous_mode"]
    return let(mode, lambda value: variant_as_type(value, "boolean")).eqNullSafe(True)


def is_failover_candidate(member: Column, max_lag: int) -> Column:
    """Return whether a member is eligible for promotion.

    Requires a ``sync_only`` column computed by :func:`is_synchronous`.
    """
    role = member["role"]
    return (
        ((role == "sync_standby") | (~F.col("sync_only") & (role == "replica")))
        & (member["state"] == "running")
        & (variant_as_type(member["lag"], "double") <= max_lag)
        & ~variant_as_type(member["tags"]["nofailover"], "boolean").eqNullSafe(True)
    )


def rank_candidates(polls: DataFrame, max_lag: int) -> DataFrame:
    """Rank the failover candidates in each poll by ascending replication lag."""

    def to_candidate(member: Column, index: Column) -> Column:
        lag = variant_as_type(member["lag"], "double").alias("lag")
        name = variant_as_type(member["name"], "string").alias("candidate")
        is_sync = (member["role"] == "sync_standby").alias("is_sync")
        return F.when(
            is_failover_candidate(member, max_lag), F.struct(lag, index, name, is_sync)
        )

    members = read_json("cluster_json", CLUSTER_SCHEMA)["members"]
    ranked = F.sort_array(F.array_compact(F.transform(members, to_candidate)))
    return (
        with_computed_once(polls, sync_only=is_synchronous())
        .select(*SNAPSHOT_KEY, F.posexplode(ranked).alias("place", "member"))
        .select(
            *SNAPSHOT_KEY,
            (F.col("place") + 1).alias("pos"),
            "member.candidate",
            F.col("member.lag").try_cast("long").alias("lag_bytes"),
            "member.is_sync",
        )
        .distinct()
    )


def find_drift(polls: DataFrame, bucket: int) -> DataFrame:
    """Find time buckets where a cluster's nodes differ in their latest configuration or version."""
    polls_with_config = polls.where(F.col("config_json").isNotNull())
    reports = (
        with_computed_once(polls_with_config, status=parse_status())
        .select(
            variant_as_type("status.patroni.scope", "string").alias("scope"),
            floor_to_bucket("clock", bucket).alias("bucket"),
            *SNAPSHOT_KEY,
            config_digest(),
            F.col("status.patroni.version").cast("string").alias("version"),
        )
        .where(F.col("scope").isNotNull())
    )
    return (
        latest_row(reports, ["scope", "bucket", "host"])
        .groupBy("scope", "bucket")
        .agg(
            F.count("*").alias("hosts"),
            F.count_distinct("config").alias("configs"),
            F.count_distinct("version").alias("versions"),
        )
        .where((F.col("configs") > 1) | (F.col("versions") > 1))
    )


def find_missing_sync_standby_periods(polls: DataFrame) -> DataFrame:
    """Find periods when master polls report synchronous mode but no running synchronous standby.

    Consecutive affected polls share the timestamp of the next unaffected poll, which serves as both
    the period's end time and its grouping key.
    """
    parsed = with_computed_once(
        polls.where(F.col("error").isNull()),
        status=parse_status(),
        members=read_json("cluster_json", CLUSTER_SCHEMA)["members"],
        config=read_json("config_json", CONFIG_SCHEMA),
    )
    state, role, scope = (
        variant_as_type(f"status.{field}", "string")
        for field in ("state", "role", "patroni.scope")
    )
    standbys = F.filter(
        "members", lambda m: (m["role"] == "sync_standby") & (m["state"] == "running")
    )
    lacks_standby = variant_as_type("config.synchronous_mode", "boolean") & (
        F.size(standbys) == 0
    )
    poll_counts = (
        parsed.where((state == "running") & (role == "master") & (scope != ""))
        .where(F.col("members").isNotNull() & F.col("config").isNotNull())
        .groupBy(scope.alias("scope"), "clock")
        .agg(F.count_distinct(F.when(lacks_standby, F.col("host"))).alias("polls"))
    )
    healthy_clock = F.when(F.col("polls") == 0, F.col("clock"))
    return (
        look_ahead(poll_counts, ["scope"], end_clock=nearest(healthy_clock))
        .where(F.col("polls") > 0)
        .groupBy("scope", "end_clock")
        .agg(F.min("clock").alias("start_clock"), F.sum("polls").alias("polls"))
        .select("scope", "start_clock", "end_clock", "polls")
    )


def measure_availability(polls: DataFrame, as_of: int, max_staleness: int) -> DataFrame:
    """Compute the seconds each host spent up, down and in an unknown state.

    A successful poll's state is carried forward for at most ``max_staleness`` seconds.
    """
    states = evaluate_poll_health(polls.where(F.col("clock") <= as_of)).select(
        *SNAPSHOT_KEY, "state"
    )
    duration = F.coalesce("next_clock", F.lit(as_of)) - F.col("clock")
    uptime, downtime = [
        F.sum(
            F.when(
                F.col("state") == state, F.least(duration, F.lit(max_staleness))
            ).otherwise(0)
        )
        for state in (1, 0)
    ]
    return (
        look_ahead(states.distinct(), ["host"], next_clock=nearest("clock"))
        .groupBy("host")
        .agg(
            uptime.alias("up_seconds"),
            downtime.alias("down_seconds"),
            (F.sum(duration) - uptime - downtime).alias("unknown_seconds"),
            percent(uptime, uptime + downtime).alias("up_percent"),
        )
    )


def failover_candidates(
    spark: SparkSession,
    source: str,
    max_lag: int = MAX_LAG_BYTES,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Rank the replicas eligible for promotion, using the cluster state in each node's polls."""
    polls = read_table(spark, source, "node_polls", host, start, end)
    return rank_candidates(polls, max_lag)


def config_drift(
    spark: SparkSession, source: str, bucket: int = 5 * MINUTE
) -> DataFrame:
    """Detect configuration or agent version drift between the nodes of a cluster."""
    return find_drift(read_table(spark, source, "node_polls"), bucket)


def node_availability(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    max_staleness: int = 10 * MINUTE,
) -> DataFrame:
    """Measure how long each node was up, down or not observed."""
    polls = read_table(spark, source, "node_polls")
    return measure_availability(polls, resolve_as_of(polls, as_of), max_staleness)


def sync_standby_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find periods when a synchronous cluster had no standby, so a failover could lose commits."""
    return find_missing_sync_standby_periods(read_table(spark, source, "node_polls"))
