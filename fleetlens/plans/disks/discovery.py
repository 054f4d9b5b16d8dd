"""Discover each host's block devices and create catalog items for them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY
from fleetlens.functions.documents import to_json
from fleetlens.functions.keys import fill_macro
from fleetlens.operators.fences import optimization_barrier
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row, with_row_number
from fleetlens.operators.timeframes import bounds, resolve_as_of
from fleetlens.plans.catalog.hosts import host_names
from fleetlens.plans.catalog.templates import (
    extract_discovery_rules,
    extract_item_prototypes,
)
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.history import store_metric
from fleetlens.sinks.versioned import VersionedTable
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SNAPSHOT_KEY
from fleetlens.sources.templates import parse_exports

DISCOVERY_KEY = "custom.vfs.discover_disks"
DEVICE_MACRO = "{#DEVICENAME}"

# A device whose name contains any of these substrings is an optical, loop or memory device.
PSEUDO_DEVICES = ("sr", "loop", "ram")

_DOCUMENT_SCHEMA = f"data array<struct<`{DEVICE_MACRO}`: string>>"
_ID_BUCKETS = 1_024


def is_real_device() -> Column:
    """Return a predicate on ``device`` that excludes pseudo-devices."""
    return ~F.col("device").rlike("|".join(PSEUDO_DEVICES))


def build_discovery_documents(lines: DataFrame) -> DataFrame:
    """Build one JSON document per poll with a sorted list of its real devices."""
    devices = F.collect_set(
        F.when(is_real_device(), F.struct(F.col("device").alias(DEVICE_MACRO)))
    )
    document = to_json(F.struct(F.sort_array(devices).alias("data")))
    return lines.groupBy(*SNAPSHOT_KEY).agg(document.alias("value_text"))


def _with_presence_flag(devices: DataFrame) -> DataFrame:
    """Filter to real devices and flag those in the host's latest poll as ``present``."""
    devices = optimization_barrier(devices)
    latest_polls = devices.groupBy("host").agg(F.max("last_seen").alias("newest"))
    return (
        lookup_join(devices, latest_polls, ["host"])
        .where(is_real_device())
        .select(
            *devices.columns, (F.col("last_seen") == F.col("newest")).alias("present")
        )
    )


def get_current_devices(lines: DataFrame) -> DataFrame:
    """Return the real devices in each host's latest poll."""
    observed_devices = lines.groupBy("host", "device").agg(
        F.max("clock").alias("last_seen")
    )
    return (
        _with_presence_flag(observed_devices).where("present").select("host", "device")
    )


def track_devices(lines: DataFrame, as_of: int, lifetime: int) -> DataFrame:
    """Return each device's first and last seen times, poll count and status at ``as_of``.

    A missing device is ``lost``, or ``expired`` if last seen more than ``lifetime`` seconds ago.
    """
    observed_devices = (
        lines.where(F.col("clock") <= as_of)
        .groupBy("host", "device")
        .agg(
            F.min("clock").alias("first_seen"),
            F.max("clock").alias("last_seen"),
            F.count_distinct("clock").alias("polls"),
        )
    )
    status = (
        F.when(F.col("present"), "present")
        .when(as_of - F.col("last_seen") > lifetime, "expired")
        .otherwise("lost")
    )
    return (
        _with_presence_flag(observed_devices)
        .withColumn("status", status)
        .drop("present")
    )


def get_disk_prototypes(exports: DataFrame) -> DataFrame:
    """Return the first prototype per item key from the latest parseable disk discovery rule."""
    rules = extract_discovery_rules(parse_exports(exports)).where(
        F.col("rule.key") == DISCOVERY_KEY
    )
    latest_rules = rules.where(F.col("export_id") == bounds(rules, "export_id")[1])
    return first_row(
        extract_item_prototypes(latest_rules).dropna(subset="item_key"),
        ["item_key"],
        ["place"],
    )


def expand_prototypes(
    devices: DataFrame, prototypes: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Create one item per ``hostid``, ``device`` and prototype, substituting the device name macro.

    The prototypes come from one rule in one file, so they are small enough to send to the tasks
    as a single array.
    """
    setting_cols = (
        "master_key",
        "value_type",
        "history_seconds",
        "keep_trends",
        "steps",
    )
    collected_prototypes = prototypes.agg(
        F.collect_list(F.struct("item_key", "name", "place", *setting_cols))
    )
    macro_cols = ("item_key", "name", "master_key")
    substitutions = {
        name: fill_macro(name, DEVICE_MACRO, "device") for name in macro_cols
    }
    items = (
        devices.withColumn("prototypes", collected_prototypes.scalar())
        .select("hostid", "device", *extra_cols, F.inline("prototypes"))
        .withColumns(substitutions)
    )
    return first_row(items, ["hostid", "item_key"], ["place", "device"]).drop("place")


def compare_with_catalog(discovered: DataFrame, items: DataFrame) -> DataFrame:
    """Add each discovered item's catalog row as ``existing`` and its change type as ``change``."""
    join_keys = ["hostid", "item_key"]
    existing_items = first_row(items, join_keys, ["itemid"]).select(
        *join_keys, F.struct("*").alias("existing")
    )
    change_type = (
        F.when(F.col("existing").isNull(), "insert")
        .when(F.col("existing.name").eqNullSafe(F.col("name")), "keep")
        .otherwise("update")
    )
    return discovered.join(existing_items.hint("merge"), join_keys, "left").withColumn(
        "change", change_type
    )


def assign_item_ids(
    df: DataFrame, columns: Sequence[str], max_item_id: int
) -> DataFrame:
    """Assign unique IDs above ``max_item_id`` and select the available catalog ``columns``.

    Rows are numbered per hash bucket with interleaved IDs to avoid a single-partition window.
    """
    bucketed = df.withColumn(
        "stripe", F.pmod(F.xxhash64("hostid", "item_key"), F.lit(_ID_BUCKETS))
    )
    itemid = max_item_id + F.col("pos").cast("long") * _ID_BUCKETS - F.col("stripe")
    with_ids = with_row_number(bucketed, ["stripe"], ["hostid", "item_key"]).withColumn(
        "itemid", itemid
    )
    return with_ids.select([name for name in columns if name in with_ids.columns])


def build_item_upserts(changes: DataFrame, max_item_id: int) -> DataFrame:
    """Build the rows to upsert: renamed items, and new items with IDs above ``max_item_id``."""
    updates = changes.where(F.col("change") == "update").select(
        F.inline(F.array(F.col("existing").withField("name", F.col("name"))))
    )
    inserts = assign_item_ids(
        changes.where(F.col("change") == "insert"), updates.columns, max_item_id
    )
    return updates.unionByName(inserts, allowMissingColumns=True)


def open_item_catalog(source_items: DataFrame, output: str) -> VersionedTable:
    """Open ``item_catalog`` under ``output``, initializing it from ``source_items`` on first use."""
    catalog = VersionedTable(
        source_items.sparkSession, f"{output}/item_catalog", ["itemid"]
    )
    if not catalog.versions():
        catalog.replace(
            source_items.withColumn("retire_after", F.lit(None).cast("long"))
        )
    return catalog


def discover_disks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store one discovery document per poll, listing the host's real block devices."""
    documents = build_discovery_documents(read_table(spark, source, "disk_lines"))
    devices = F.from_json("value_text", _DOCUMENT_SCHEMA)["data"][DEVICE_MACRO]
    return store_metric(documents, DISCOVERY_KEY, output).select(
        *SNAPSHOT_KEY,
        F.size(devices).alias("device_count"),
        F.array_join(devices, ",").alias("devices"),
        F.col("value_text").alias("document"),
    )


def device_lifecycle(
    spark: SparkSession, source: str, as_of: int | None = None, lifetime: int = 14 * DAY
) -> DataFrame:
    """Report when each disk was first and last seen, and whether it is present, lost or expired."""
    lines = read_table(spark, source, "disk_lines")
    return track_devices(lines, resolve_as_of(lines, as_of), lifetime)


def sync_discovered_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create one item per current disk and prototype, and upsert them into ``item_catalog``.

    The catalog is initialized from ``metric_items``. Returns the change type for each item.
    """
    catalog = open_item_catalog(
        read_table(spark, source, "metric_items"), resolve_output_folder(spark, output)
    )
    items = catalog.read()
    hosts = host_names(read_table(spark, source, "monitored_hosts"))
    devices = lookup_join(
        get_current_devices(read_table(spark, source, "disk_lines")), hosts, ["host"]
    )
    prototypes = get_disk_prototypes(read_table(spark, source, "template_exports"))
    changes = materialize(
        compare_with_catalog(expand_prototypes(devices, prototypes), items)
    )
    catalog.upsert(build_item_upserts(changes, bounds(items, "itemid")[1]))
    existing_itemid = F.col("existing.itemid").alias("existing_itemid")
    return changes.select(
        "hostid", "item_key", "device", "name", "change", existing_itemid
    )
