"""Load raw snapshots into tables partitioned by day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import day_of
from fleetlens.functions.documents import to_json
from fleetlens.operators.joins import lookup_join, union_all
from fleetlens.operators.partitions import estimate_task_count
from fleetlens.plans.catalog.hosts import host_names
from fleetlens.session import (
    materialize,
    resolve_output_folder,
    run_together,
    scratch_scope,
)
from fleetlens.sinks.appending import append_new
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY

SNAPSHOT_TABLES = ("session_snapshots", "lock_snapshots", "statement_stats")


def _store(
    rows: DataFrame, counts: DataFrame, registered: DataFrame, path: str
) -> DataFrame:
    """Deduplicate and append new rows from registered hosts.

    Range partitioning by time co-locates duplicates and sets the file layout in a single shuffle.
    """
    valid_rows = lookup_join(rows, registered, ["host"], "left_semi")
    id_col = "pid" if "pid" in rows.columns else "queryid"
    num_tasks = estimate_task_count(counts, weight="count")
    deduplicated = valid_rows.repartitionByRange(
        num_tasks, "clock", "host", id_col
    ).distinct()
    return append_new(
        deduplicated.withColumn("day", day_of()),
        path,
        rows.columns,
        ["day"],
        regroup=False,
    )


def _validate_hosts(
    raw_tables: dict[str, DataFrame], registered: DataFrame
) -> DataFrame:
    """Count each ``source`` table's rows and find those from unregistered hosts in a single scan.

    Each distinct rejected row is returned as a JSON ``record`` with its occurrence ``count``.
    A table's valid rows are counted under a null ``record``.
    """
    known_hosts = registered.select("host").distinct().withColumn("_known", F.lit(True))
    is_rejected = F.col("_known").isNull()
    flagged = union_all(
        lookup_join(rows, known_hosts, ["host"], "left").select(
            *[F.when(is_rejected, F.col(name)).alias(name) for name in SNAPSHOT_KEY],
            F.when(is_rejected, to_json(F.struct(*rows.columns))).alias("record"),
            F.lit(table).alias("source"),
        )
        for table, rows in raw_tables.items()
    )
    return flagged.groupBy(*flagged.columns).count()


def _append_to_quarantine(screened: DataFrame, path: str) -> DataFrame:
    records = (
        screened.where(F.col("record").isNotNull())
        .drop("count")
        .withColumn("day", day_of())
    )
    return append_new(records, path, records.columns)


def load_tables(
    raw_tables: dict[str, DataFrame], hosts: DataFrame, output: str
) -> list[DataFrame]:
    """Append new snapshot rows and return the quarantine table followed by each target table."""
    registered = host_names(hosts)
    with scratch_scope():
        validation_results = materialize(_validate_hosts(raw_tables, registered))
        writes = [
            partial(
                _append_to_quarantine,
                validation_results,
                f"{output}/snapshot_quarantine",
            )
        ]
        for table, rows in raw_tables.items():
            counts = validation_results.where(F.col("source") == table)
            writes.append(
                partial(_store, rows, counts, registered, f"{output}/{table}")
            )
        return run_together(hosts.sparkSession, *writes)


def _label_with_counter(rows: DataFrame, counter: str) -> DataFrame:
    return rows.select("source", day_of().alias("day"), F.lit(counter).alias("counter"))


def load_snapshots(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and load the three snapshot tables, partitioned by day.

    Rows from unregistered hosts are written to ``snapshot_quarantine`` as JSON, with their source
    table name. Returns reconciliation counts per table and input day: rows read, duplicates, and
    total rows stored and quarantined.
    """
    output = resolve_output_folder(spark, output)
    raw_tables = {table: read_table(spark, source, table) for table in SNAPSHOT_TABLES}
    quarantined, *stored = load_tables(
        raw_tables, read_table(spark, source, "monitored_hosts"), output
    )
    labeled_dfs = [_label_with_counter(quarantined, "quarantined")]
    for (table, rows), target in zip(raw_tables.items(), stored):
        labeled_dfs.append(
            _label_with_counter(rows.withColumn("source", F.lit(table)), "read")
        )
        labeled_dfs.append(
            _label_with_counter(target.withColumn("source", F.lit(table)), "stored")
        )
    read_count, stored_count, quarantined_count = [
        F.count_if(F.col("counter") == counter)
        for counter in ("read", "stored", "quarantined")
    ]
    return (
        union_all(labeled_dfs)
        .groupBy("source", "day")
        .agg(
            read_count.alias("rows_read"),
            (read_count - stored_count - quarantined_count).alias("rows_repeated"),
            stored_count.alias("rows_stored"),
            quarantined_count.alias("rows_quarantined"),
        )
        .where(F.col("rows_read") > 0)
    )
