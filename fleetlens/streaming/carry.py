"""State persisted between micro-batches.

Streams buffer each row until no earlier row of its series can arrive, so every batch resumes each
series exactly where the previous batch ended. Prepending the last few rows of each series lets a
micro-batch reuse the ordered operators of the batch jobs. This keeps a single definition of every
rule, avoids per-series Python execution and never assigns all rows of a key to one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sinks.versioned import VersionedTable


class BatchStateTable:
    """A small state table versioned by batch ID, so a replayed batch starts from the same state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the latest state saved before ``batch_id``, or ``None`` if there is none."""
        return self._table.read(before=batch_id)

    def prepend_to(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Union the previous state with the batch, flagging the batch's rows with ``is_new``."""
        new_df = batch_df.withColumn("is_new", F.lit(True))
        state_df = self.before(batch_id)
        if state_df is None:
            return new_df
        return new_df.unionByName(state_df.withColumn("is_new", F.lit(False)))

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save ``df`` as the state for the next batch and read it back.

        State that this run saved two batches ago is no longer needed and is deleted.
        """
        df = df.drop("is_new")
        version_dir = self._table.replace(df.hint("rebalance"), number=batch_id)
        self._table.remove_superseded()
        return self._table.spark.read.schema(df.schema).parquet(version_dir.path)
