"""Spark session setup, shared scratch storage and execution helpers."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.storage import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("fleetlens").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark):
        # Streaming state partitions are never coalesced, and local parallelism is limited by cores.
        set_default_conf(
            spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def set_default_conf(spark: SparkSession, name: str, value: object) -> None:
    """Set a config value for the rest of the session unless it is already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``settings`` the user has not set, until the last context using them exits."""
    with _SETTINGS_LOCK:
        ref_counts = _SETTING_REF_COUNTS.setdefault(spark, Counter())
        managed_keys = [
            name
            for name in settings
            if ref_counts[name] or spark.conf.get(name, None) is None
        ]
        for name in managed_keys:
            spark.conf.set(name, settings[name])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_counts.subtract(managed_keys)
            for name in managed_keys:
                if not ref_counts[name]:
                    spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, else a new shared scratch folder removed on scope or Spark exit."""
    if output:
        return output
    folder = ScratchFolder(spark, f"{get_shared_folder(spark)}/fleetlens")
    if (scope := _SCRATCH_SCOPE.get()) is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders that this thread created inside the block."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def get_writer_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for persistent tables, using Zstandard if no Parquet codec is set."""
    return {
        "parquet.compression": spark.conf.get(
            "spark.sql.parquet.compression.codec", "zstd"
        )
    }


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to truncate their lineage.

    The table survives executor loss. Unlike a checkpoint, it is compressed and has accurate size
    statistics; an inherited estimate would be squared on each iteration of a loop. The shuffle
    files used to compute it are cleaned up immediately.
    """
    spark = rows.sparkSession
    path = f"{resolve_output_folder(spark, None)}/rows"
    with unless_chosen(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached for the duration of a ``with`` block."""
    if rows.storageLevel.useDisk or rows.storageLevel.useMemory:
        yield rows
        return
    with unless_chosen(rows.sparkSession, {_CACHED_PLAN_PARTITIONING_SETTING: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
