"""High-water mark tracking for incremental jobs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetlens import storage


@dataclass(frozen=True)
class HighWaterMark:
    """A monotonically increasing position, stored as empty folder names to make writes atomic."""

    spark: SparkSession
    path: str

    def read(self) -> int | None:
        """Return the highest recorded position, or ``None`` before the first run."""
        return max(
            map(int, storage.list_child_names(self.spark, self.path)), default=None
        )

    def advance(self, position: int) -> None:
        """Record that everything up to ``position`` has been processed."""
        storage.make_folder(self.spark, f"{self.path}/{position}")
