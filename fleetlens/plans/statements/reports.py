"""Per-snapshot statement rankings and the collectors that store them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE
from fleetlens.functions.numbers import to_hundredths, to_whole_number, whole_quotient
from fleetlens.functions.statements import is_not_bare_control, is_panel_statement
from fleetlens.operators.packing import entry_schema, pack_json, unpack_json
from fleetlens.operators.ranking import latest_row, top_k, top_k_with_share
from fleetlens.operators.timeframes import filter_recent, resolve_as_of
from fleetlens.sinks.history import store_metric, store_report
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

# The item keys under which the rankings are stored.
DUMP_KEY = "pgsql.pg_stat_statements.dump[]"
WHOLE_NUMBER_DUMP_KEY = "pgsql.pg_stat_statements.integer_dump[]"
SLOWEST_KEY = "pgsql.pg_stat_statements.slowest[]"

DUMP_SIZE = 50


def _top_by_total_time(stats: DataFrame, limit: int) -> DataFrame:
    order = [F.desc("total_exec_time"), "queryid", "dbid", "userid"]
    return top_k_with_share(
        stats.distinct(), SNAPSHOT_KEY, order, limit, "total_exec_time"
    )


def _max_exec_time(literal: bool) -> Column:
    """Return the maximum execution time, or the minimum if ``literal``, to match legacy dumps."""
    return F.col("min_exec_time" if literal else "max_exec_time")


def rank_by_total_time(
    stats: DataFrame, limit: int = DUMP_SIZE, literal: bool = False
) -> DataFrame:
    """Rank each snapshot's statements by total time; ``_cpu`` is their share of its total."""
    return _top_by_total_time(stats, limit).select(
        *SNAPSHOT_KEY,
        "pos",
        "query",
        "calls",
        F.rint("min_exec_time").alias("_min"),
        F.rint("mean_exec_time").alias("_avg"),
        F.rint(_max_exec_time(literal)).alias("_max"),
        whole_quotient("rows", "calls").cast("double").alias("_rows"),
        F.rint("total_exec_time").alias("_time"),
        F.col("share").alias("_cpu"),
    )


def rank_in_whole_numbers(
    stats: DataFrame, limit: int = DUMP_SIZE, literal: bool = False
) -> DataFrame:
    """Rank by total time with bigint metrics. The ``*_calls`` columns hold times, not counts."""
    return _top_by_total_time(stats, limit).select(
        *SNAPSHOT_KEY,
        "pos",
        "query",
        "calls",
        to_whole_number("min_exec_time").alias("min_calls"),
        to_whole_number("mean_exec_time").alias("avg_calls"),
        to_whole_number(_max_exec_time(literal)).alias("max_calls"),
        whole_quotient("rows", "calls").alias("rows_ret"),
        to_whole_number("total_exec_time").alias("total_time"),
        to_whole_number("share").alias("percentage_cpu"),
    )


def rank_by_mean_time(stats: DataFrame, limit: int = DUMP_SIZE) -> DataFrame:
    """Rank each snapshot's statements by mean time, deduplicating on query text and metrics."""
    dedup_key = (*SNAPSHOT_KEY, "query", "total_exec_time", "calls", "mean_exec_time")
    deduplicated = stats.where(is_not_bare_control()).select(*dedup_key).distinct()
    order = [F.desc("mean_exec_time"), "query", "total_exec_time", "calls"]
    return top_k_with_share(
        deduplicated, SNAPSHOT_KEY, order, limit, "total_exec_time"
    ).select(
        *SNAPSHOT_KEY,
        "pos",
        to_hundredths("share").alias("percent"),
        F.rint("total_exec_time").alias("total"),
        "calls",
        to_hundredths("mean_exec_time").alias("mean"),
        F.lower("query").alias("query"),
    )


def collect_statement_dump(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    literal: bool = False,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store each snapshot's top 50 statements by total execution time as one JSON sample.

    ``literal`` populates ``_max`` with the minimum to match dumps from legacy collectors.
    """
    stats = read_table(spark, source, "statement_stats", host, start, end)
    ranked = rank_by_total_time(stats, literal=literal)
    return store_report(ranked, DUMP_KEY, output)


def top_statements_integer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    literal: bool = False,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store each snapshot's top 50 statements by total time in the calls panel's integer schema.

    ``literal`` populates ``max_calls`` with the minimum to match dumps from legacy collectors.
    """
    stats = read_table(spark, source, "statement_stats", host, start, end)
    ranked = rank_in_whole_numbers(stats, literal=literal)
    return store_report(ranked, WHOLE_NUMBER_DUMP_KEY, output)


def slowest_statements(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Store each snapshot's top 50 statements by mean time, excluding control statements."""
    stats = read_table(spark, source, "statement_stats", host, start, end)
    return store_report(rank_by_mean_time(stats), SLOWEST_KEY, output, snapshots=stats)


def costliest_statements_now(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: int | None = None,
    look_back: int = 10 * MINUTE,
    limit: int = 20,
) -> DataFrame:
    """Build the panel of each host's current most expensive statements from raw statistics.

    Stores a dump of every snapshot, then queries each host's latest stored dump.
    """
    stats = read_table(spark, source, "statement_stats")
    ranked = rank_by_total_time(stats)
    dumps = store_metric(pack_json(ranked), DUMP_KEY, output)
    latest_dumps = latest_row(
        filter_recent(dumps, resolve_as_of(stats, as_of), look_back), ["host"]
    )
    statements = unpack_json(latest_dumps, entry_schema(ranked)).withColumnRenamed(
        "pos", "place"
    )
    panel_statements = statements.where(is_panel_statement(any_case=True))
    return top_k(panel_statements, ["host"], ["place"], limit).select(
        "host",
        "pos",
        "clock",
        F.lower("query").alias("query"),
        "calls",
        F.col("_avg").alias("average"),
        F.col("_rows").alias("rows_returned"),
        F.col("_time").alias("total"),
        F.col("_cpu").alias("cpu"),
    )
