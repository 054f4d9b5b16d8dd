"""Mutable, versioned tables on plain Parquet.

Parquet files are immutable, and overwriting a directory loses data if the job fails midway. Every
write therefore goes to a new numbered directory, which is committed once Spark writes its
``_SUCCESS`` marker. A version is either a snapshot (``full``) or a delta (``changes``), so upsert
cost scales with the changes rather than the table size. Concurrent writers are not supported.

To migrate to a table format that supports ``MERGE``, replace this module and ``daily``.
"""

import re
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import storage
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row
from fleetlens.session import cached, create_empty_df

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(full|changes)-[0-9a-f]+")
_MAX_CHANGE_FOLDERS = 100


class Version(NamedTuple):
    """A committed version directory of a table."""

    number: int
    is_full: bool
    path: str


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions of a table, newest first."""
    for name in reversed(storage.list_child_names(spark, path)):
        match = _VERSION_FOLDER_PATTERN.fullmatch(name)
        if match and storage.exists(spark, f"{path}/{name}/_SUCCESS"):
            yield Version(int(match[1]), match[2] == "full", f"{path}/{name}")


def apply_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes read from later delta versions to a snapshot."""
    # Directory names sort by version number, so the greatest path holds the latest change.
    changes_df = changes_df.withColumn("_file", F.col("_metadata.file_path"))
    latest_df = first_row(changes_df, key, [F.desc("_file")])
    unchanged_df = lookup_join(snapshot_df, changes_df.select(*key), key, "left_anti")
    return unchanged_df.unionByName(
        latest_df.where(~F.col("_deleted")).select(*snapshot_df.columns)
    )


class VersionedTable:
    """A table at ``path`` that supports overwrites and, if it has a ``key``, upserts."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self._written: deque[tuple[int, storage.ScratchFolder]] = deque()

    def versions(self, before: int | None = None) -> list[Version]:
        """Return the versions that make up the table: the latest snapshot and subsequent deltas.

        Older versions are never read again and may be removed by storage cleanup.
        """
        active_versions = []
        for version in iter_committed_versions(self.spark, self.path):
            if before is None or version.number < before:
                active_versions.insert(0, version)
                if version.is_full:
                    break
        return active_versions

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state before a version; ``None`` if no version exists."""
        versions = self.versions(before)
        if not versions:
            return None
        snapshot_df = self.spark.read.parquet(versions[0].path)
        if len(versions) == 1:
            return snapshot_df
        changes_df = self.spark.read.parquet(
            *[version.path for version in versions[1:]]
        )
        return apply_changes(snapshot_df, changes_df, self.key)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if no version exists."""
        df = self.read()
        return create_empty_df(self.spark, schema) if df is None else df

    def replace(
        self, df: DataFrame, number: int | None = None
    ) -> storage.ScratchFolder:
        """Write ``df`` as a new snapshot of the table and return its directory."""
        return self._write(df, "full", number)

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Insert or update the rows of ``df`` by key, and delete the keys in ``deleted``."""
        if not self.versions():
            self.replace(df)
        else:
            self._write_changes(self._as_changes(df, deleted))

    def merge(
        self, df: DataFrame, replacing: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Upsert only new or changed rows, so that a rerun writes nothing.

        ``replacing`` selects the existing rows that ``df`` replaces. Selected rows whose key is
        missing from ``df`` are deleted.
        """
        target_df = self.read()
        if target_df is None:
            self.replace(df)
            return
        with cached(df):
            deleted_df = None
            if replacing:
                deleted_df = lookup_join(
                    replacing(target_df), df.select(*self.key), self.key, "left_anti"
                )
            self.upsert(lookup_join(df, target_df, df.columns, "left_anti"), deleted_df)

    def remove_superseded(self) -> None:
        """Delete the versions written by this instance that precede the last two snapshots.

        Streaming jobs call this to limit storage growth. Versions from other runs are retained.
        """
        current = self.versions()
        previous = self.versions(before=current[0].number) if current else []
        while previous and self._written and self._written[0][0] < previous[0].number:
            self._written.popleft()[1].remove()

    def _as_changes(self, df: DataFrame, deleted: DataFrame | None) -> DataFrame:
        upserts_df = df.withColumn("_deleted", F.lit(False))
        if deleted is None:
            return upserts_df
        tombstones_df = deleted.select(*self.key, F.lit(True).alias("_deleted"))
        return upserts_df.unionByName(tombstones_df, allowMissingColumns=True)

    def _write_changes(self, changes_df: DataFrame) -> None:
        with cached(changes_df):
            if changes_df.count() == 0:
                return
            self._write(changes_df.hint("rebalance"), "changes")
        snapshot_size, *delta_sizes = [
            storage.size_in_bytes(self.spark, version.path)
            for version in self.versions()
        ]
        # Compact once the deltas are larger than the snapshot to keep reads and writes cheap.
        if len(delta_sizes) >= _MAX_CHANGE_FOLDERS or (
            len(delta_sizes) > 1 and sum(delta_sizes) > snapshot_size
        ):
            self.replace(self.read())

    def _write(
        self, df: DataFrame, version_type: str, number: int | None = None
    ) -> storage.ScratchFolder:
        if number is None:
            number = max((version.number + 1 for version in self.versions()), default=0)
        version_dir = storage.ScratchFolder(
            self.spark, f"{self.path}/{number:010d}-{version_type}"
        )
        df.write.parquet(version_dir.path)
        self._written.append((number, version_dir))
        return version_dir


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read the result back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        VersionedTable(spark, path).replace(df).path
    )
