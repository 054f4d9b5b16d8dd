"""Append-only tables stored as plain partitioned directories that any Spark job can read."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens import storage
from fleetlens.functions.clocks import MINUTE, floor_to_bucket
from fleetlens.operators.joins import lookup_join
from fleetlens.session import cached, create_empty_df, get_writer_options

_FILE_BUCKET_SECONDS = 2 * MINUTE
# Only this many leading key columns are used for file pruning; later ones may be long strings.
_MAX_PRUNING_KEYS = 3


def read_appended(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.load(path, format=file_format, schema=schema)


def append_new(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    regroup: bool = True,
) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the full table.

    The append is idempotent: a rerun adds nothing, and a retry after an interrupted write adds only
    the missing rows. A key must always map to the same partition. Concurrent writes to the same
    table are not supported.

    Set ``regroup=False`` if the input partitions are already well sized. Where possible, they are
    then sorted by ``clock`` and written without repartitioning, which avoids a shuffle.
    """
    spark = rows.sparkSession

    def write(new_rows: DataFrame) -> None:
        if new_rows is rows and not regroup:
            new_rows = rows.sortWithinPartitions(*partition_by, "clock")
        elif partition_by:
            new_rows = repartition_for_write(new_rows, partition_by)
        # Spark commits all task output under its application attempt ID, which defaults to 0.
        # A random ID prevents this write from committing orphaned output from a killed write.
        attempt_id = 1 + secrets.randbelow(2**30)
        writer = new_rows.write.option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer = writer.options(**get_writer_options(spark))
        writer.save(path, file_format, mode="append", partitionBy=list(partition_by))

    if storage.exists(spark, path):
        with cached(rows):
            existing = read_appended(spark, path, rows.schema, file_format)
            existing_keys = _prune_by_key_range(
                existing, rows, [*partition_by, *key[:_MAX_PRUNING_KEYS]]
            ).select(*key)
            missing_rows = (
                rows
                if existing_keys.isEmpty()
                else lookup_join(rows, existing_keys, key, "left_anti")
            )
            # For an unpartitioned table, Spark would write a file even for an empty DataFrame.
            if partition_by or not missing_rows.isEmpty():
                write(missing_rows)
    else:
        write(rows)
    return read_appended(spark, path, rows.schema, file_format)


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the partition columns and, if ``clock`` is present, by time bucket.

    This limits the file count per partition and lets readers skip files by clock. Adaptive query
    execution coalesces small shuffle partitions and splits large ones, so a high-volume day is
    still written in parallel.
    """
    if "clock" not in rows.columns:
        return rows.hint("rebalance", *partition_by)
    bucketed = rows.withColumn(
        "_period", floor_to_bucket("clock", _FILE_BUCKET_SECONDS)
    )
    return bucketed.hint("rebalance", *partition_by, "_period").drop("_period")


def _prune_by_key_range(
    existing: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to the min/max ranges of ``rows`` so that scans can skip other files."""
    bounds = rows.agg(*[F.array(F.min(name), F.max(name)) for name in columns]).first()
    for name, (low, high) in zip(columns, bounds):
        existing = existing.where(
            F.col(name).isNull() | F.col(name).between(F.lit(low), F.lit(high))
        )
    return existing
