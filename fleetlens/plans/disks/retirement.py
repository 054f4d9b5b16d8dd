"""Mark the items of lost disks for retirement and delete them after a grace period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import DAY
from fleetlens.functions.keys import fill_macro
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row
from fleetlens.operators.timeframes import bounds, resolve_as_of
from fleetlens.plans.catalog.hosts import host_names
from fleetlens.plans.disks import discovery
from fleetlens.plans.disks.discovery import DEVICE_MACRO
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sources.landed import read_table

_ITEM_JOIN_KEY = ("hostid", "item_key")


def extract_devices_from_keys(items: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Match item keys against prototype patterns and extract the non-empty ``device`` name."""
    key, parts = F.col("item_key"), F.col("parts")
    literal_parts = F.split("item_key", rf"\Q{DEVICE_MACRO}\E").alias("parts")
    collected_patterns = prototypes.agg(
        F.collect_list(F.struct(key.alias("pattern"), literal_parts, "place"))
    )
    device_name_length = F.try_divide(
        F.length(key) - F.length(F.array_join(parts, "")), F.size(parts) - 1
    )
    matches = (
        items.select(*_ITEM_JOIN_KEY, collected_patterns.scalar().alias("prototypes"))
        .select(*_ITEM_JOIN_KEY, F.inline("prototypes"))
        .where(key.startswith(parts[0]))
        .withColumn(
            "device",
            F.substring(key, F.length(parts[0]) + 1, device_name_length.cast("int")),
        )
        .where(
            (F.col("device") != "")
            & (fill_macro("pattern", DEVICE_MACRO, "device") == key)
        )
    )
    return first_row(matches, _ITEM_JOIN_KEY, ["place"]).select(
        *_ITEM_JOIN_KEY, "device"
    )


def classify_disk_keys(
    lines: DataFrame,
    prototypes: DataFrame,
    hosts: DataFrame,
    items: DataFrame,
    as_of: int,
    lifetime: int,
) -> DataFrame:
    """Compute ``action`` and ``retire_after`` for every disk item key of the polled hosts.

    A device found only in the catalog is treated as last seen at its host's first poll.
    """
    host_lookup = host_names(hosts)
    devices = lookup_join(
        discovery.track_devices(lines, as_of, lifetime), host_lookup, ["host"]
    )
    lost_since = F.when(F.col("status") != "present", F.col("last_seen")).alias(
        "lost_since"
    )
    discovered_items = materialize(
        discovery.expand_prototypes(devices, prototypes, lost_since)
    )
    lines_as_of = lines.where(F.col("clock") <= as_of)
    first_polls = lines_as_of.groupBy("host").agg(F.min("clock").alias("lost_since"))
    catalog_only_items = lookup_join(
        lookup_join(
            extract_devices_from_keys(items, prototypes),
            discovered_items.select(*_ITEM_JOIN_KEY),
            _ITEM_JOIN_KEY,
            "left_anti",
        ),
        lookup_join(first_polls, host_lookup, ["host"]).drop("host"),
        ["hostid"],
    )
    deadline = F.col("lost_since") + lifetime
    action = (
        F.when(deadline.isNull(), "keep")
        .when(deadline < as_of, "retire")
        .otherwise("mark")
    )
    disk_items = discovered_items.unionByName(
        catalog_only_items, allowMissingColumns=True
    )
    return disk_items.withColumns({"action": action, "retire_after": deadline})


def retire_lost_disk_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: int | None = None,
    lifetime: int = 14 * DAY,
) -> DataFrame:
    """Mark the items of lost disks in ``item_catalog`` and delete them after ``lifetime`` seconds.

    Marking sets ``retire_after``, which is cleared if the disk reappears. Missing items are
    inserted for unexpired disks, and all other items are unchanged. Returns the action and
    retirement deadline for each disk item key.
    """
    lines = read_table(spark, source, "disk_lines")
    source_items = read_table(spark, source, "metric_items")
    catalog = discovery.open_item_catalog(
        source_items, resolve_output_folder(spark, output)
    )
    items = catalog.read()
    prototypes = materialize(
        discovery.get_disk_prototypes(read_table(spark, source, "template_exports"))
    )
    hosts = read_table(spark, source, "monitored_hosts")
    all_keys = source_items.select(*_ITEM_JOIN_KEY).union(items.select(*_ITEM_JOIN_KEY))
    classified_keys = materialize(
        classify_disk_keys(
            lines, prototypes, hosts, all_keys, resolve_as_of(lines, as_of), lifetime
        )
    )

    should_retire = F.col("action") == "retire"
    matched_items = lookup_join(
        items,
        classified_keys.select(
            *_ITEM_JOIN_KEY, "action", F.col("retire_after").alias("due")
        ),
        _ITEM_JOIN_KEY,
    )
    outdated_items = matched_items.where(
        ~should_retire & ~F.col("due").eqNullSafe(F.col("retire_after"))
    )
    updates = outdated_items.withColumn("retire_after", F.col("due")).select(
        *items.columns
    )
    missing_items = lookup_join(
        classified_keys.where(~should_retire),
        items.select(*_ITEM_JOIN_KEY),
        _ITEM_JOIN_KEY,
        "left_anti",
    )
    max_item_id = max(bounds(table, "itemid")[1] for table in (source_items, items))
    inserts = discovery.assign_item_ids(missing_items, items.columns, max_item_id)
    catalog.upsert(
        updates.unionByName(inserts, allowMissingColumns=True),
        matched_items.where(should_retire),
    )

    existing_ids = source_items.groupBy(*_ITEM_JOIN_KEY).agg(
        F.min("itemid").alias("existing_itemid")
    )
    return lookup_join(
        classified_keys.select(*_ITEM_JOIN_KEY, "device", "action", "retire_after"),
        existing_ids,
        _ITEM_JOIN_KEY,
        "left",
    )
