"""Helpers shared by the tests."""

import datetime
import itertools
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.schemas import TABLE_SCHEMAS
from fleetlens.sql import load_sql


class LandingZone:
    """A test landing directory whose files are written with increasing modification times."""

    def __init__(self, directory: Path) -> None:
        self.source = str(directory)
        self._numbers = itertools.count()

    def add(self, table: str, rows: Iterable[dict] = ()) -> None:
        """Append one Parquet file to ``table``. Missing columns are filled with nulls."""
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
        file_index = next(self._numbers)
        path = Path(self.source) / f"{table}.parquet" / f"{file_index:04d}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name("_landing")
        pq.write_table(pa.Table.from_pylist(list(rows), schema), staging_path)
        os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
        staging_path.rename(path)


def read_landed_rows(source: str, table: str) -> list[dict]:
    """Read the rows of a landing table without Spark."""
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or a landing table name."""
    struct_type = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the data files under ``directory``."""
    return set(Path(directory).rglob("part-*"))


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table under ``source``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.UTC)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    null_mask = [value is None for value in row]
    return (
        non_float_key,
        null_mask,
        [value for value in row if isinstance(value, float)],
    )


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows and duplicate counts match, in any order and within float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_reference_sql(query_name: str, source: str) -> list[tuple]:
    """Run the named reference query in DuckDB against the tables under ``source``."""
    return connect_duckdb(source).execute(load_sql(query_name)).fetchall()
