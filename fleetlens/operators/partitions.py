"""Partition sizing based on row count.

Spark sizes tasks by compressed bytes. Telemetry is about thirty times larger in memory than on
disk, so such tasks exceed their memory as soon as they group or sort whole rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.fences import optimization_barrier

MAX_TASK_ROWS = 250_000
MIN_TASK_ROWS = 10_000


def estimate_task_count(rows: DataFrame, weight: str | None = None) -> int:
    """Estimate the tasks needed to fit each partition in memory and use all cores if worthwhile.

    This triggers a count, so call it on a source table before any join, or on an aggregated table
    whose ``weight`` column holds the number of source rows that each row represents.
    """
    row_count = (
        rows.agg(F.zeroifnull(F.sum(weight))).first()[0] if weight else rows.count()
    )
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    return max(math.ceil(row_count / MAX_TASK_ROWS), parallelism, 2)


def repartition_for_reuse(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` in one shuffle that all consumers within a query reuse."""
    repartitioned = optimization_barrier(
        rows.repartition(num_partitions, *keys), but=keys
    )
    # Joins add key filters that bypass the barrier; a nondeterministic condition blocks pushdown.
    return repartitioned.where(F.spark_partition_id() >= 0)
