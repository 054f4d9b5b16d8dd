"""Panels built from the JSON dumps in the item history."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import MINUTE, age_seconds, parse_instant
from fleetlens.functions.documents import read_json, variant_as_type
from fleetlens.functions.statements import is_panel_statement
from fleetlens.operators.fences import with_computed_once
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row, latest_row, with_row_number, top_k
from fleetlens.operators.timeframes import filter_recent, resolve_as_of
from fleetlens.plans.catalog.items import Catalog
from fleetlens.session import cached, resolve_output_folder, run_together
from fleetlens.sinks.appending import append_new
from fleetlens.sinks.daily import DailyTable
from fleetlens.sources.landed import read_table

# The names of the items that hold dumps.
ACTIVITY_DUMP = "PostgreSQL: pg_stat_activity dump"
STATEMENT_DUMP = "PostgreSQL: pg_stat_statements dump"

LOOK_BACK = 10 * MINUTE
PANEL_SIZE = 20

# A layout maps each panel column to its source field in the dump and that field's data type.
Layout = Mapping[str, tuple[str, str]]

ACTIVITY_LAYOUT: Layout = {
    "query": ("query", "string"),
    "datname": ("datname", "string"),
    "query_start": ("query_start", "string"),
    "duration": ("duration", "double"),
}
FRACTIONAL_LAYOUT: Layout = {
    "query": ("query", "string"),
    "calls": ("calls", "bigint"),
    "minimum": ("_min", "double"),
    "average": ("_avg", "double"),
    "maximum": ("_max", "double"),
    "rows_returned": ("_rows", "double"),
    "total": ("_time", "double"),
    "cpu": ("_cpu", "double"),
}
WHOLE_NUMBER_LAYOUT: Layout = {
    "query": ("query", "string"),
    "calls": ("calls", "bigint"),
    "minimum": ("min_calls", "bigint"),
    "maximum": ("max_calls", "bigint"),
    "average": ("avg_calls", "bigint"),
    "rows_returned": ("rows_ret", "bigint"),
    "total": ("total_time", "bigint"),
    "cpu": ("percentage_cpu", "bigint"),
}


def _parse_objects(json_col: Column | str, *layouts: Layout) -> Column:
    """Parse a dump into structs with the layouts' fields; null if it is not a JSON array."""
    fields = dict.fromkeys(field for layout in layouts for field, _ in layout.values())
    return read_json(
        json_col, f"array<struct<{', '.join(f'{name}: variant' for name in fields)}>>"
    )


def get_latest_dumps(
    history: DataFrame,
    catalog: Catalog,
    item_name: str,
    as_of: int | None,
    look_back: int,
) -> DataFrame:
    """Return each host's latest dump in the ``look_back`` seconds up to ``as_of``.

    Selection happens before parsing, so only one dump per host is parsed. If it is not a JSON
    array, the host's panel stays empty instead of showing stale data.
    """
    as_of = resolve_as_of(history, as_of)
    dumps = catalog.where(F.col("name") == item_name).describe(
        filter_recent(history, as_of, look_back)
    )
    latest = latest_row(dumps, ["host"])
    return latest.select(
        "host", "clock", "seq", F.lit(as_of).alias("as_of"), "value_text"
    )


def _metadata_columns(dumps: DataFrame) -> list[str]:
    return dumps.drop("value_text").columns


def _with_lowercase_objects(dumps: DataFrame, layout: Layout) -> DataFrame:
    return with_computed_once(
        dumps, objects=_parse_objects(F.lower("value_text"), layout)
    )


def _explode_objects(
    dumps: DataFrame, array_col: Column | str = "objects"
) -> DataFrame:
    return dumps.select("*", F.posexplode(array_col).alias("place", "object"))


def unpack_objects(dumps: DataFrame, layout: Layout) -> DataFrame:
    """Explode lowercased dumps into one row per panel statement, with its index as ``place``."""
    fields = [
        variant_as_type(f"object.{field}", dtype).alias(name)
        for name, (field, dtype) in layout.items()
    ]
    objects = _explode_objects(_with_lowercase_objects(dumps, layout))
    return objects.select(*_metadata_columns(dumps), "place", *fields).where(
        is_panel_statement()
    )


def unpack_by_position(dumps: DataFrame, layout: Layout) -> DataFrame:
    """Like :func:`unpack_objects`, but filter each field independently and zip by position.

    This reproduces dashboards that use one JSON path per column. A filtered-out statement or a
    null field misaligns later rows, pairing statements with other statements' metrics.
    """

    def extract_values(name: str, field: str, dtype: str) -> Column:
        values = F.transform(
            "objects", lambda entry: variant_as_type(entry[field], dtype)
        )
        if name == "query":
            return F.filter(values, lambda query: is_panel_statement(query))
        return F.array_compact(
            F.array_remove(values, "") if name == "datname" else values
        )

    arrays = [extract_values(name, *spec).alias(name) for name, spec in layout.items()]
    zipped = _explode_objects(
        _with_lowercase_objects(dumps, layout), F.arrays_zip(*arrays)
    )
    return zipped.select(*_metadata_columns(dumps), "place", "object.*").dropna(
        subset="query"
    )


def rank_activity(
    dumps: DataFrame,
    database: str | None = None,
    literal: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Rank the statements in activity dumps by descending duration at ``as_of``, nulls first.

    Dumps provide either a start time or the duration at dump time. ``database`` is an unanchored
    regex matched against the lowercased database name. ``literal`` zips fields by position and
    ignores the durations recorded in the dump.
    """
    statements = (unpack_by_position if literal else unpack_objects)(
        dumps, ACTIVITY_LAYOUT
    )
    if database is not None:
        statements = statements.where(F.col("datname").rlike(database))
    duration = age_seconds(parse_instant("query_start"), "as_of")
    if not literal:
        duration = F.coalesce(
            duration, F.col("duration") + (F.col("as_of") - F.col("clock"))
        )
    with_duration = statements.withColumn("duration", duration)
    ranked = with_row_number(
        with_duration, ["host"], [F.desc_nulls_first("duration"), "place"]
    )
    return ranked.select(
        "host", "pos", F.col("clock").alias("tm"), "query", "duration", *extra
    )


def rank_statements(
    dumps: DataFrame, layout: Layout, order_by: str, limit: int, literal: bool = False
) -> DataFrame:
    """Return each host's top ``limit`` statements by descending ``order_by``, nulls first."""
    statements = (unpack_by_position if literal else unpack_objects)(dumps, layout)
    ranked = top_k(statements, ["host"], [F.desc_nulls_first(order_by), "place"], limit)
    return ranked.select("host", "pos", *layout)


def parse_statement_dumps(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Parse the latest version of each statement dump into ``objects``; null if malformed."""
    dumps = catalog.where(F.col("name") == STATEMENT_DUMP).describe(history)
    deduplicated = first_row(dumps, ["itemid", "clock"], [F.desc("seq")])
    objects = _parse_objects("value_text", FRACTIONAL_LAYOUT, WHOLE_NUMBER_LAYOUT)
    return with_computed_once(deduplicated, objects=objects)


def explode_statement_dumps(dumps: DataFrame) -> DataFrame:
    """Explode parsed statement dumps of either layout into one typed row per object."""

    def extract_field(name: str, fractional_field: str, dtype: str) -> Column:
        aliases = dict.fromkeys([fractional_field, WHOLE_NUMBER_LAYOUT[name][0]])
        return F.coalesce(
            *[variant_as_type(f"object.{alias}", dtype) for alias in aliases]
        )

    fields = [
        extract_field(name, *spec).alias(name)
        for name, spec in FRACTIONAL_LAYOUT.items()
    ]
    position = (F.col("place") + 1).alias("pos")
    return _explode_objects(dumps).select("itemid", "clock", position, "host", *fields)


def _read_latest_dumps(
    spark: SparkSession,
    source: str,
    item_name: str,
    as_of: int | None,
    look_back: int,
    host: str | None,
) -> DataFrame:
    history = read_table(spark, source, "item_history")
    catalog = Catalog.read(spark, source).on_host(host)
    return get_latest_dumps(history, catalog, item_name, as_of, look_back)


def panel_activity(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    database: str = "ledger",
    limit: int = PANEL_SIZE,
    host: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build the panel of each host's longest-running statements in databases matching a regex."""
    dumps = _read_latest_dumps(spark, source, ACTIVITY_DUMP, as_of, look_back, host)
    return (
        rank_activity(dumps, database, literal).where(F.col("pos") <= limit).drop("tm")
    )


def panel_activity_detail(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    host: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build the panel of workload statements in each host's latest activity dump, longest first."""
    dumps = _read_latest_dumps(spark, source, ACTIVITY_DUMP, as_of, look_back, host)
    return rank_activity(dumps, literal=literal)


def panel_activity_positional(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    database: str = "ledger",
    limit: int = PANEL_SIZE,
    host: str | None = None,
) -> DataFrame:
    """Build the activity panel, zipping fields by position to compare with legacy dashboards."""
    return panel_activity(
        spark, source, as_of, look_back, database, limit, host, literal=True
    )


def panel_statements_by_cpu(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    limit: int = PANEL_SIZE,
    host: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build the panel of each host's top statements by share of execution time."""
    dumps = _read_latest_dumps(spark, source, STATEMENT_DUMP, as_of, look_back, host)
    ranked = rank_statements(dumps, FRACTIONAL_LAYOUT, "cpu", limit, literal)
    return ranked.drop("minimum", "maximum")


def panel_statements_positional(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    limit: int = PANEL_SIZE,
    host: str | None = None,
) -> DataFrame:
    """Build the execution-time panel, zipping by position to compare with legacy dashboards."""
    return panel_statements_by_cpu(
        spark, source, as_of, look_back, limit, host, literal=True
    )


def panel_statements_by_calls(
    spark: SparkSession,
    source: str,
    as_of: int | None = None,
    look_back: int = LOOK_BACK,
    limit: int = PANEL_SIZE,
    host: str | None = None,
    literal: bool = False,
) -> DataFrame:
    """Build the panel of each host's most-called statements from its latest whole-number dump."""
    dumps = _read_latest_dumps(spark, source, STATEMENT_DUMP, as_of, look_back, host)
    return rank_statements(dumps, WHOLE_NUMBER_LAYOUT, "calls", limit, literal)


def unpack_statement_dumps(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Unpack every stored statement dump into the ``dumped_statements`` table for analysis.

    A re-ingested dump replaces all rows of its previous version. Dumps that are not JSON arrays
    are written to ``dump_quarantine``.
    """
    output = resolve_output_folder(spark, output)
    history = read_table(spark, source, "item_history")
    with cached(parse_statement_dumps(history, Catalog.read(spark, source))) as dumps:
        rows = explode_statement_dumps(dumps)
        dump_key = ["itemid", "clock"]
        table = DailyTable(
            spark, f"{output}/dumped_statements", rows.schema, [*dump_key, "pos"]
        )
        existing_rows = lookup_join(
            table.on_days_of(dumps), dumps.select(*dump_key), dump_key, "left_semi"
        )
        malformed = dumps.where(F.col("objects").isNull()).drop("objects")
        run_together(
            spark,
            partial(table.merge, rows, existing_rows),
            partial(
                append_new, malformed, f"{output}/dump_quarantine", ["seq", "itemid"]
            ),
        )
    return table.read()
