"""Status documents and health time series derived from raw node poll responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE
from fleetlens.functions.columns import literal_map
from fleetlens.functions.documents import read_json, to_json, variant_as_type
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.heartbeat import discard_unchanged
from fleetlens.operators.series import deduplicate_keep_first, has_value
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import open_derived_history, store_metric
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SERIES_KEY, SNAPSHOT_KEY, VALUE_COLUMNS

STATUS_KEY = "patroni.status[]"
REPLICA_KEY = "pgsql.replica.status[]"
CLOCK_REPORT_KEY = "timedatectl.output"

# These map the item key of each node series to its source field in the status document.
NUMERIC_SERIES = {
    "patroni.monitoring_state": "monitoring_state",
    "patroni.state": "state",
    "patroni.cluster_unlocked": "cluster_unlocked",
    "patroni.visible_cluster_members": "visible_members",
    "patroni.db_port_check_failed_cluster_members": "failed_members",
}
TEXT_SERIES = {"patroni.monitoring_error": "monitoring_error", "patroni.role": "role"}
THROTTLED_SERIES = {"patroni.scope": "scope", "patroni.version": "version"}

LABELLED_KEYS = ("patroni.monitoring_state", "patroni.state")
STATE_LABELS = {0.0: "Down", 1.0: "Up"}

MAX_ERROR_LENGTH = 255

STATUS_SCHEMA = """struct<
    state: variant, role: variant, cluster_unlocked: variant,
    patroni: struct<scope: variant, version: variant>
>"""
# Members are only counted here, so the schema omits their fields.
MEMBER_LIST_SCHEMA = "struct<members: array<struct<>>>"


def parse_status() -> Column:
    """Parse a poll's status response, returning null unless it is a JSON object."""
    return read_json("status_json", STATUS_SCHEMA)


def evaluate_poll_health(polls: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return the status of every poll, including duplicates, plus ``extra_columns`` of the poll.

    A poll is valid (``monitoring_state`` 1) if it has a state, a member list and no error. Any
    other poll yields a failure record that reports only the error.
    """
    member_count = F.array_size(
        read_json("cluster_json", MEMBER_LIST_SCHEMA)["members"]
    )
    parsed = polls.withColumns({"status": parse_status(), "members": member_count})
    parsed = parsed.withColumn("state", variant_as_type("status.state", "string"))
    is_valid = (
        F.col("error").isNull()
        & F.col("state").isNotNull()
        & F.col("members").isNotNull()
    )
    reachable_count = F.zeroifnull(
        F.array_size(F.filter("probes", lambda probe: probe["port_open"]))
    )
    error = F.substring(F.translate("error", "'\n", ""), 1, MAX_ERROR_LENGTH)
    status_columns = {
        "state": (F.col("state") == "running").cast("int"),
        "role": variant_as_type("status.role", "string"),
        "scope": variant_as_type("status.patroni.scope", "string"),
        "version": variant_as_type("status.patroni.version", "string"),
        "cluster_unlocked": variant_as_type("status.cluster_unlocked", "boolean").cast(
            "int"
        ),
        "visible_members": F.col("members"),
        "failed_members": F.col("members") - reachable_count,
    }
    return parsed.select(
        *SNAPSHOT_KEY,
        is_valid.cast("int").alias("monitoring_state"),
        F.coalesce(F.when(is_valid, ""), error, F.lit("invalid response")).alias(
            "monitoring_error"
        ),
        *[
            F.when(is_valid, value).alias(name)
            for name, value in status_columns.items()
        ],
        *extra_columns,
    )


def _unpivot_to_samples(
    health: DataFrame, numeric_series: dict[str, str], text_series: dict[str, str]
) -> DataFrame:
    def build_sample(key: str, value_num: Column, value_text: Column) -> Column:
        return F.struct(
            F.lit(key).alias("item_key"),
            value_num.cast("double").alias("value_num"),
            value_text.cast("string").alias("value_text"),
        )

    samples = [
        build_sample(key, F.col(field), F.lit(None))
        for key, field in numeric_series.items()
    ]
    samples += [
        build_sample(key, F.lit(None), F.col(field))
        for key, field in text_series.items()
    ]
    unpivoted = health.select(*SNAPSHOT_KEY, F.inline(F.array(*samples))).where(
        has_value()
    )
    return unpivoted.select(*SERIES_KEY, "clock", *VALUE_COLUMNS)


def build_health_samples(polls: DataFrame, heartbeat: int) -> DataFrame:
    """Build each node's nine series. Unchanged scope and version repeat once per ``heartbeat``."""
    health = optimization_barrier(evaluate_poll_health(polls).distinct())
    throttled = discard_unchanged(
        _unpivot_to_samples(health, {}, THROTTLED_SERIES),
        SERIES_KEY,
        VALUE_COLUMNS,
        heartbeat,
    )
    return _unpivot_to_samples(health, NUMERIC_SERIES, TEXT_SERIES).unionByName(
        throttled
    )


def extract_clock_sync_lines(samples: DataFrame) -> DataFrame:
    """Extract the clock report lines that mention synchronization, with 1-based line numbers."""
    reports = deduplicate_keep_first(
        samples.where(F.col("item_key") == CLOCK_REPORT_KEY), ["value_text"]
    )
    lines = F.posexplode(F.split("value_text", "\n")).alias("place", "line")
    return (
        reports.select(*SNAPSHOT_KEY, lines)
        .where(F.col("line").contains("synchronized"))
        .select(*SNAPSHOT_KEY, (F.col("place") + 1).alias("line_no"), "line")
    )


def collect_node_health(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store one JSON status document per health poll, or a failure record for an invalid poll."""
    polls = read_table(spark, source, "node_polls", host, start, end)
    health = evaluate_poll_health(polls).distinct()
    schema = health.drop(*SNAPSHOT_KEY).schema
    documents = health.select(
        *SNAPSHOT_KEY, to_json(F.struct(*schema.names)).alias("value_text")
    )
    stored = store_metric(documents, STATUS_KEY, output)
    return stored.select(
        *SNAPSHOT_KEY, F.inline(F.array(F.from_json("value_text", schema)))
    )


def node_health_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    heartbeat: int = 5 * MINUTE,
) -> DataFrame:
    """Write each node's nine health series to ``node_history``; return them with Up/Down labels."""
    polls = read_table(spark, source, "node_polls")
    path = f"{resolve_output_folder(spark, output)}/node_history"
    history = open_derived_history(spark, path, host="string", item_key="string")
    history.revise(build_health_samples(polls, heartbeat), polls, "host")
    label = literal_map(STATE_LABELS)[F.col("value_num")]
    return history.read().withColumn(
        "label", F.when(F.col("item_key").isin(*LABELLED_KEYS), label)
    )


def collect_replica_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store whether each database is a replica in recovery (1) or a primary (0)."""
    polls = read_table(spark, source, "node_polls", host, start, end)
    polls_with_status = polls.where(F.col("in_recovery").isNotNull())
    flags = polls_with_status.select(
        *SNAPSHOT_KEY, F.col("in_recovery").cast("int").alias("value_num")
    )
    stored = store_metric(flags.distinct(), REPLICA_KEY, output)
    return stored.select(
        *SNAPSHOT_KEY, "item_key", F.col("value_num").cast("int").alias("status")
    )


def clock_sync_status(
    spark: SparkSession,
    source: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Extract the synchronization status lines from each host's clock reports."""
    samples = read_table(spark, source, "agent_samples", host, start, end)
    return extract_clock_sync_lines(samples)
