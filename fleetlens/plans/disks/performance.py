"""Disk performance from the kernel's per-device counters."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE, floor_to_bucket
from fleetlens.operators.fences import with_computed_once
from fleetlens.operators.ordered import join_as_of
from fleetlens.operators.ranking import first_row
from fleetlens.operators.series import (
    elapsed_seconds,
    counter_increase,
    rate_per_second,
    with_previous,
)
from fleetlens.plans.disks.discovery import is_real_device
from fleetlens.plans.sessions.reports import count_sessions
from fleetlens.session import cached, resolve_output_folder, run_together
from fleetlens.sinks.appending import append_new
from fleetlens.sinks.daily import DailyTable
from fleetlens.sinks.history import to_samples, open_derived_history
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

# The first eleven numeric fields of a device's line, in order. All but io_active are counters.
FIELDS = (
    "read_ops",
    "read_merged",
    "read_sectors",
    "read_ms",
    "write_ops",
    "write_merged",
    "write_sectors",
    "write_ms",
    "io_active",
    "io_ms",
    "weight_io_ms",
)
SECTOR_BYTES = 512
KEY_PREFIX = "custom.vfs.dev."

# Maps each graph series to its source field.
GRAPH_SERIES = {
    "read_bytes": "read_sectors",
    "write_bytes": "write_sectors",
    "read_merged": "read_merged",
    "write_merged": "write_merged",
    "read_ops": "read_ops",
    "write_ops": "write_ops",
    "io_active": "io_active",
}
GRAPHS = {
    "bytes": ("read_bytes", "write_bytes"),
    "merged": ("read_merged", "write_merged"),
    "ops": ("read_ops", "write_ops"),
    "overview": tuple(GRAPH_SERIES),
}

DEVICE_KEY = ("host", "device")
_COUNTERS_PATTERN = rf"^\s*+((?:\d++\s++){{{len(FIELDS) - 1}}}\d++)(?:\s|\z)"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of real devices into a ``numbers`` array and add a ``valid`` flag.

    A line is valid if it starts with eleven unsigned integers that each fit in a bigint.
    """
    tokens = F.split(F.regexp_extract("line", _COUNTERS_PATTERN, 1), r"\s+")
    parsed = with_computed_once(
        lines.where(is_real_device()), numbers=tokens.try_cast("array<bigint>")
    )
    parsed_field_count = F.array_size(F.array_compact("numbers"))
    return parsed.withColumn("valid", parsed_field_count.eqNullSafe(len(FIELDS)))


def counter_columns(fields: Sequence[str] = FIELDS) -> list[Column | str]:
    """Return the columns for a parsed line's device key, ``clock`` and the given fields."""
    return [
        *DEVICE_KEY,
        "clock",
        *[F.get("numbers", FIELDS.index(name)).alias(name) for name in fields],
    ]


def select_valid_counters(
    lines: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Select the given fields from every valid line, without deduplicating."""
    return parse_lines(lines).where("valid").select(*counter_columns(fields))


def quarantine_invalid(parsed: DataFrame, output: str) -> None:
    """Append the parsed lines that are not valid to ``disk_line_quarantine``."""
    invalid = (
        parsed.where(~F.col("valid")).select(*SNAPSHOT_KEY, "device", "line").distinct()
    )
    append_new(invalid, f"{output}/disk_line_quarantine", [*DEVICE_KEY, "clock"])


def _with_previous_counters(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    return with_previous(
        select_valid_counters(lines, fields).distinct(), DEVICE_KEY, fields
    )


def _metric_value(field: str) -> Column:
    """Return a gauge's value or a counter's per-second rate, converting sectors to bytes."""
    if field == "io_active":
        return F.col(field).cast("double")
    return (
        rate_per_second(field) * SECTOR_BYTES
        if field.endswith("sectors")
        else rate_per_second(field)
    )


def build_disk_samples(
    counters: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Build samples for each device's eleven series from deduplicated counter readings.

    The optional ``predicate`` filters the readings after their previous values are added.
    """
    metric_structs = [
        F.struct(
            F.lit(field.replace("_", ".")).alias("field"),
            _metric_value(field).alias("value_num"),
        )
        for field in FIELDS
    ]
    with_previous_values = with_previous(counters, DEVICE_KEY, FIELDS)
    if predicate is not None:
        with_previous_values = with_previous_values.where(predicate)
    unpivoted = with_previous_values.select(
        *DEVICE_KEY, "clock", F.inline(F.array(*metric_structs))
    )
    item_key = F.concat(F.lit(KEY_PREFIX), "field", F.lit("["), "device", F.lit("]"))
    return to_samples(unpivoted.where(F.col("value_num").isNotNull()), item_key)


def open_disk_history(spark: SparkSession, output: str) -> DailyTable:
    """Open the ``disk_history`` table under ``output``."""
    return open_derived_history(
        spark, f"{output}/disk_history", host="string", item_key="string"
    )


def read_disk_series(history: DailyTable) -> DataFrame:
    """Read the samples from the disk history table."""
    return history.read().select(
        "host", "item_key", "clock", F.col("value_num").alias("value")
    )


def aggregate_graph_points(lines: DataFrame, bucket: int) -> DataFrame:
    """Average each graph series per time bucket; the overview graph also includes min and max.

    All of a device's series are aggregated in wide format, so only the results are unpivoted.
    """

    def build_stats(field: str) -> Column:
        value = _metric_value(field)
        return F.struct(
            F.count(value).alias("points"),
            F.min(value).alias("min_value"),
            F.avg(value).alias("avg_value"),
            F.max(value).alias("max_value"),
        )

    def build_series_struct(graph: str, name: str) -> Column:
        labels = [F.lit(graph).alias("graph"), F.lit(name).alias("series")]
        return F.struct(*labels, F.col(name).alias("stats"))

    series_structs = [
        build_series_struct(graph, name)
        for graph, names in GRAPHS.items()
        for name in names
    ]
    is_overview = F.col("graph") == "overview"
    min_max_cols = {
        name: F.when(is_overview, F.col(name)) for name in ("min_value", "max_value")
    }
    return (
        _with_previous_counters(lines, list(GRAPH_SERIES.values()))
        .groupBy(*DEVICE_KEY, floor_to_bucket("clock", bucket).alias("bucket"))
        .agg(*[build_stats(field).alias(name) for name, field in GRAPH_SERIES.items()])
        .select(*DEVICE_KEY, "bucket", F.inline(F.array(*series_structs)))
        .select(*DEVICE_KEY, "graph", "series", "bucket", "stats.*")
        .where(F.col("points") > 0)
        .withColumns(min_max_cols)
    )


def find_busiest_disks(lines: DataFrame) -> DataFrame:
    """Return the device with the highest IO utilization in each poll."""
    busy_percent = F.try_divide(
        counter_increase("io_ms"), 10 * elapsed_seconds()
    ).alias("busy_percent")
    utilization = (
        _with_previous_counters(lines, ["io_ms"])
        .select(*SNAPSHOT_KEY, "device", busy_percent)
        .dropna()
    )
    return first_row(utilization, SNAPSHOT_KEY, [F.desc("busy_percent"), "device"])


def join_io_waits_to_disk_load(
    sessions: DataFrame, lines: DataFrame, max_age: int
) -> DataFrame:
    """Join each snapshot's IO waiter count to the latest disk load under ``max_age`` seconds old."""
    waiter_counts = count_sessions(
        sessions, F.col("wait_event_type") == "IO", "io_waiters"
    )
    load = F.struct(F.col("clock").alias("disk_clock"), "device", "busy_percent").alias(
        "load"
    )
    joined = join_as_of(
        waiter_counts, find_busiest_disks(lines).select(*SNAPSHOT_KEY, load), ["host"]
    )
    recent_load = F.when(
        F.col("clock") - F.col("load.disk_clock") < max_age, F.col("load")
    )
    return joined.withColumn("load", recent_load).select(
        *waiter_counts.columns, "load.*"
    )


def disk_performance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute eleven series per disk from raw counter lines and store them in ``disk_history``.

    Late-arriving lines correct subsequent rates. Invalid lines go to ``disk_line_quarantine``.
    """
    output = resolve_output_folder(spark, output)
    lines = read_table(spark, source, "disk_lines")
    history = open_disk_history(spark, output)
    invalid_line = F.when(~F.col("valid"), F.col("line")).alias("line")
    with cached(
        parse_lines(lines).select(*counter_columns(), "valid", invalid_line)
    ) as parsed:
        counters = parsed.where("valid").drop("valid", "line").distinct()
        run_together(
            spark,
            partial(history.revise, build_disk_samples(counters), parsed, "host"),
            partial(quarantine_invalid, parsed, output),
        )
    return read_disk_series(history)


def disk_graphs(
    spark: SparkSession,
    source: str,
    bucket: int = 10 * MINUTE,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Return the data points for each disk's four graphs: bytes, merges, operations and overview."""
    lines = read_table(spark, source, "disk_lines", host, start, end)
    return aggregate_graph_points(lines, bucket)


def io_waits_with_disk_load(
    spark: SparkSession, source: str, max_age: int = 10 * MINUTE
) -> DataFrame:
    """Join counts of sessions waiting on IO to the busiest disk to identify disk bottlenecks."""
    sessions = read_table(spark, source, "session_snapshots")
    return join_io_waits_to_disk_load(
        sessions, read_table(spark, source, "disk_lines"), max_age
    )
