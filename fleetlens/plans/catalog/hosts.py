"""Registered hosts and their groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import null_if_empty
from fleetlens.operators.joins import lookup_join
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.versioned import VersionedTable
from fleetlens.sources.landed import read_table


def host_names(hosts: DataFrame) -> DataFrame:
    """Select each host's ``hostid`` and its name as ``host``, the join key for telemetry."""
    return hosts.select("hostid", F.col("name").alias("host"))


def _metadata_value(name: str) -> Column:
    """Extract the trimmed value of the last ``name=value`` entry in ``metadata``."""
    values = F.regexp_extract_all("metadata", F.lit(f"(?:^|;) *{name} *=([^;]*)"))
    return F.trim(F.try_element_at(values, F.lit(-1)))


def host_groups(hosts: DataFrame) -> DataFrame:
    """Explode metadata such as ``env=prod;groups=db,unix`` into one row per host and group.

    A host without groups gets one row with a null group.
    """
    groups = F.transform(
        F.split(_metadata_value("groups"), ","), lambda group: F.trim(group)
    )
    return hosts.select(
        "hostid",
        F.explode_outer(F.array_distinct(F.array_remove(groups, ""))).alias(
            "host_group"
        ),
        F.col("name").alias("host"),
        null_if_empty(_metadata_value("env")).alias("env"),
    )


def register_host_groups(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sync the ``host_groups`` table with the metadata that agents send.

    A host that re-registers has its memberships replaced; other hosts are left unchanged.
    """
    hosts = read_table(spark, source, "monitored_hosts")
    path = f"{resolve_output_folder(spark, output)}/host_groups"
    memberships = VersionedTable(spark, path, ["hostid", "host_group"])
    memberships.merge(
        host_groups(hosts),
        replacing=lambda stored_df: lookup_join(
            stored_df, hosts.select("hostid"), ["hostid"], "left_semi"
        ),
    )
    return memberships.read()
