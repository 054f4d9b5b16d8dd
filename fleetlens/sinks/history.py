"""The sample history that all collectors append to.

It is partitioned as ``OUTPUT/history/kind=numeric|text/day=DATE``, so a single pass writes both the
numeric and the text history, and readers can prune partitions by kind and day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import day_of
from fleetlens.operators.joins import union_all
from fleetlens.operators.packing import entry_schema, pack_json, unpack_json
from fleetlens.session import cached, resolve_output_folder
from fleetlens.sinks.appending import append_new, read_appended
from fleetlens.sinks.daily import DailyTable

SAMPLE_KEY = ("host", "item_key", "clock")
HISTORY_SCHEMA = """
    host string, item_key string, clock bigint, value_num double, value_text string,
    kind string, day date
"""


def _sample_kind() -> Column:
    return F.when(F.col("value_num").isNotNull(), "numeric").otherwise("text")


def open_derived_history(
    spark: SparkSession, path: str, **series_columns: str
) -> DailyTable:
    """Open the numeric and text history for values derived from adjacent samples, such as rates.

    Late-arriving samples change these values, so the table cannot be append-only.
    ``series_columns`` maps the columns that identify a series to their data types.
    """
    series_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in series_columns.items()
    )
    schema = f"{series_ddl}, clock bigint, value_num double, value_text string"
    return DailyTable(
        spark,
        path,
        schema,
        [*series_columns, "clock"],
        subfolders={"kind": _sample_kind()},
    )


def append_by_kind(
    samples: DataFrame,
    path: str,
    key: Sequence[str],
    kind: Column | None = None,
    regroup: bool = True,
) -> DataFrame:
    """Append new samples in one pass, partitioned by ``kind`` and ``day``, and return the table.

    By default a sample is ``numeric`` if ``value_num`` is not null and ``text`` otherwise.
    """
    with_partition_columns = samples.withColumns(
        {"kind": _sample_kind() if kind is None else kind, "day": day_of()}
    )
    return append_new(
        with_partition_columns, path, key, ["kind", "day"], regroup=regroup
    )


def to_samples(rows: DataFrame, item_key: str | Column) -> DataFrame:
    """Convert rows with ``host``, ``clock`` and a value column to the common sample schema."""

    def column_or_null(name: str, data_type: str) -> Column:
        return (
            (F.col(name) if name in rows.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return rows.select(
        "host",
        F.lit(item_key).alias("item_key"),
        column_or_null("clock", "bigint"),
        column_or_null("value_num", "double"),
        column_or_null("value_text", "string"),
    )


def union_metrics(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Union metrics, keyed by item key, into a single DataFrame of samples."""
    return union_all(to_samples(rows, key) for key, rows in metrics.items())


def write_samples(
    samples: DataFrame, output: str | None, log: str | None = None, regroup: bool = True
) -> DataFrame:
    """Append the samples that are not already in the history, and return the full history.

    If ``log`` is set, the samples are also written to that path as JSON Lines. With
    ``regroup=False``, they are written without repartitioning where possible.
    """
    path = f"{resolve_output_folder(samples.sparkSession, output)}/history"
    if not log:
        return append_by_kind(samples, path, SAMPLE_KEY, regroup=regroup)
    with cached(samples):
        append_new(
            samples.withColumn("day", day_of()),
            log,
            SAMPLE_KEY,
            ["day"],
            "json",
            regroup,
        )
        return append_by_kind(samples, path, SAMPLE_KEY, regroup=regroup)


def read_samples(spark: SparkSession, output: str) -> DataFrame:
    """Read the sample history that collectors have written under ``output``."""
    return read_appended(spark, f"{output}/history", HISTORY_SCHEMA)


def store_metric(
    rows: DataFrame, item_key: str, output: str | None, regroup: bool = True
) -> DataFrame:
    """Append one metric to the history and return all its stored samples."""
    history = write_samples(to_samples(rows, item_key), output, regroup=regroup)
    return history.where(F.col("item_key") == item_key)


def store_report(
    report: DataFrame,
    item_key: str,
    output: str | None,
    order: Sequence[str] = ("pos",),
    snapshots: DataFrame | None = None,
    regroup: bool = True,
) -> DataFrame:
    """Store a report as one JSON array per snapshot, and return the deserialized stored rows."""
    stored_samples = store_metric(
        pack_json(report, order, snapshots), item_key, output, regroup
    )
    return unpack_json(stored_samples, entry_schema(report)).drop("entries")
