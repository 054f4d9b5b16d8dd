"""Batch and streaming readers for the landing zone.

Table ``NAME`` is stored at ``SOURCE/NAME.parquet``, ``SOURCE/NAME.orc`` or ``SOURCE/NAME.json``
(JSON Lines), as a single file or a directory of files, or in the Parquet directory ``SOURCE/NAME``
written by a job. A source may be a comma-separated list of directories, whose tables are unioned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens import storage
from fleetlens.operators.joins import union_all
from fleetlens.operators.timeframes import filter_time_range
from fleetlens.sources.schemas import TABLE_SCHEMAS

FORMATS = {".parquet": "parquet", ".orc": "orc", ".json": "json", "": "parquet"}


def _find_table_paths(
    spark: SparkSession, source: str, table: str
) -> list[tuple[str, str]]:
    locations = []
    is_path_list = "," in source and not storage.exists(spark, source)
    for directory in source.split(",") if is_path_list else [source]:
        for suffix, file_format in FORMATS.items():
            if storage.exists(spark, path := f"{directory}/{table}{suffix}"):
                locations.append((path, file_format))
                break
    if not locations:
        raise FileNotFoundError(
            f"{source} has no table {table} as Parquet, ORC or JSON"
        )
    return locations


def read_table(
    spark: SparkSession,
    source: str,
    table: str,
    host: str | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Read a table with its declared schema, without deduplicating.

    The ``host`` filter and the ``start`` to ``end`` time range are pushed down to the scan, with
    partition pruning for tables partitioned by day.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    df = union_all(
        filter_time_range(
            spark.read.load(path, file_format, schema), start, end
        ).select(*schema.names)
        for path, file_format in _find_table_paths(spark, source, table)
    )
    return df if host is None else df.where(F.col("host") == host)


def stream_table(
    spark: SparkSession,
    source: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed table as a file stream, oldest file first."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )

    def read_file_stream(path: str, file_format: str) -> DataFrame:
        if storage.is_file(spark, path):
            # The file source requires a directory or glob, so express a single file as a glob.
            directory, _, file_name = path.rpartition("/")
            path = f"{directory}/{{{file_name}}}"
        return spark.readStream.load(path, file_format, schema, **options).select(
            *schema.names
        )

    return union_all(
        read_file_stream(*location)
        for location in _find_table_paths(spark, source, table)
    )
