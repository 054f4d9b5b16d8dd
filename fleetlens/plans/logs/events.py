"""Parsing log lines into events."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import parse_utc
from fleetlens.functions.columns import null_if_empty
from fleetlens.operators.fences import with_computed_once
from fleetlens.operators.ordered import join_as_of
from fleetlens.session import cached, resolve_output_folder, run_together
from fleetlens.sinks.appending import append_new
from fleetlens.sinks.daily import DailyTable
from fleetlens.sources.landed import read_table

LOG_FILE_KEY = ("host", "file")
LOG_LINE_KEY = (*LOG_FILE_KEY, "line_no")

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# The prefixes that start an event: two PostgreSQL log formats and one Patroni format.
_POSTGRES_PREFIX_PATTERN = (
    rf"^\[(?<source>postgres)\] (?<time>{TIMESTAMP_PATTERN}) UTC "
)
_LEVEL_PATTERN = r" (?<level>[A-Z]+):"
HEADER_PATTERNS = (
    rf"{_POSTGRES_PREFIX_PATTERN}\[(?<pid>\d+)\]: \[\d+-1\] app=(?<app>[^\n]*?),user=(?<usename>[^ ,\n]*),"
    rf"db=(?<datname>[^ ,\n]*),client=(?<client>[^ ,\n]*){_LEVEL_PATTERN}  ",
    rf"{_POSTGRES_PREFIX_PATTERN}\p{{XDigit}}+\.(?<hexpid>\p{{XDigit}}+) (?<usename>[^ ,\n]*){_LEVEL_PATTERN}  ",
    rf"^\[(?<source>patroni)\] (?<time>{TIMESTAMP_PATTERN}),(?<millis>\d{{1,3}}){_LEVEL_PATTERN} ",
)
_SESSION_FIELDS = ("app", "usename", "datname", "client")
_HEADER_FIELDS = (
    "source",
    "time",
    "millis",
    "level",
    "pid",
    "hexpid",
    *_SESSION_FIELDS,
)

_LINES_PER_SLICE = 5_000


def _split_header() -> Column:
    """Split a header line into an array of its fields and then its message; null for other lines.

    Rewriting the header as newline-delimited fields and splitting avoids a regex match per field.
    """

    def rewrite_header(pattern: str) -> Column:
        replacement = "".join(
            f"${{{field}}}\n" if f"<{field}>" in pattern else "\n"
            for field in _HEADER_FIELDS
        )
        return F.when(
            F.col("line").rlike(pattern), F.regexp_replace("line", pattern, replacement)
        )

    return F.split(
        F.coalesce(*map(rewrite_header, HEADER_PATTERNS)), "\n", len(_HEADER_FIELDS) + 1
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Add ``header``: the typed fields of a line that starts an event, null for other lines."""
    fields = {
        name: null_if_empty(F.get("_parts", index))
        for index, name in enumerate(_HEADER_FIELDS)
    }
    hex_pid = F.when(F.length(fields["hexpid"]) <= 16, F.conv(fields["hexpid"], 16, 10))
    millis = F.unix_millis("_time") + F.zeroifnull(fields["millis"].cast("int"))
    header = F.struct(
        fields["source"].alias("source"),
        F.timestamp_millis(millis).alias("logged_at"),
        fields["level"].alias("level"),
        F.coalesce(fields["pid"], hex_pid).try_cast("long").alias("pid"),
        *[fields[name].alias(name) for name in _SESSION_FIELDS],
        F.get("_parts", len(_HEADER_FIELDS)).alias("message"),
    )
    with_parts = with_computed_once(lines, _parts=_split_header())
    with_timestamp = with_computed_once(with_parts, _time=parse_utc(fields["time"]))
    return with_timestamp.select(
        *lines.columns, F.when(F.col("_time").isNotNull(), header).alias("header")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse non-null lines, setting ``header`` for event starts, else ``line``."""
    parsed = with_headers(lines.where(F.col("line").isNotNull()).distinct())
    return parsed.withColumn("line", F.when(F.col("header").isNull(), F.col("line")))


def get_continuation_lines(parsed: DataFrame) -> DataFrame:
    """Return lines without a header, with their event's starting line number as ``event_line``.

    The as-of join uses only the headers' line numbers, not their text.
    """
    event_start = F.when(
        F.col("line").isNull(), F.struct(F.col("line_no").alias("event_line"))
    )
    return join_as_of(
        parsed.drop("header"), event_start, LOG_FILE_KEY, "line_no", _LINES_PER_SLICE
    )


def assemble_events(parsed: DataFrame, continuations: DataFrame) -> DataFrame:
    """Build one event per header, appending its continuation lines to ``message`` in order."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    continuations_by_event = (
        continuations.where(F.col("event_line").isNotNull())
        .groupBy(*LOG_FILE_KEY, "event_line")
        .agg(sorted_lines.alias("tail"))
        .withColumnRenamed("event_line", "line_no")
    )
    return (
        parsed.where(F.col("header").isNotNull())
        .select(*LOG_LINE_KEY, "header.*")
        .join(continuations_by_event, list(LOG_LINE_KEY), "left")
        .withColumn("message", F.concat_ws("\n", "message", "tail"))
        .drop("tail")
    )


def log_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse database and failover-agent logs into the ``log_events`` table.

    Events are upserted, so late-arriving lines update them. Lines that precede the first
    header in their file are written to ``log_line_quarantine``.
    """
    output = resolve_output_folder(spark, output)
    with (
        cached(parse_lines(read_table(spark, source, "log_lines"))) as parsed,
        cached(get_continuation_lines(parsed)) as continuations,
    ):
        # Materialize both caches first so the concurrent writes don't each compute them.
        parsed.count()
        continuations.count()
        events = assemble_events(parsed, continuations)
        event_time = F.unix_seconds("logged_at")
        table = DailyTable(
            spark, f"{output}/log_events", events.schema, LOG_LINE_KEY, event_time
        )
        orphan_lines = continuations.where(F.col("event_line").isNull()).drop(
            "event_line"
        )
        run_together(
            spark,
            partial(table.merge, events),
            partial(
                append_new, orphan_lines, f"{output}/log_line_quarantine", LOG_LINE_KEY
            ),
        )
    return table.read()
