"""Item catalog lookups and label rendering."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.keys import fill_macro, first_parameter
from fleetlens.operators.joins import lookup_join
from fleetlens.operators.ranking import first_row
from fleetlens.plans.catalog.hosts import host_names
from fleetlens.sources.landed import read_table
from fleetlens.sources.schemas import SERIES_KEY

NUMERIC_TYPES = ("FLOAT", "UNSIGNED")

# The tag that replaces applications in version 5.4 catalogs.
APPLICATION_TAG = "Application"


def is_numeric() -> Column:
    """Return whether an item has a numeric value type."""
    return F.col("value_type").isin(*NUMERIC_TYPES)


def has_tag(tag: str, value: str) -> Column:
    """Return whether an item has a tag, which is how version 5.4 catalogs group items."""
    return F.exists(
        "tags", lambda entry: (entry["tag"] == tag) & (entry["value"] == value)
    )


def in_application(name: str) -> Column:
    """Return whether an item is in an application, the grouping used by version 5.2 catalogs."""
    return F.array_contains("applications", name)


class Catalog(NamedTuple):
    """The items and the hosts they belong to. Items of unregistered hosts are never returned."""

    items: DataFrame
    hosts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Catalog":
        """Read the catalog from the landed tables."""
        return cls(
            read_table(spark, source, "metric_items"),
            read_table(spark, source, "monitored_hosts"),
        )

    def where(self, condition: Column) -> "Catalog":
        """Filter the catalog to the items that match a condition."""
        return Catalog(self.items.where(condition), self.hosts)

    def on_host(self, name: str | None) -> "Catalog":
        """Filter the catalog to one host, or return it unchanged if ``name`` is ``None``."""
        return (
            Catalog(self.items, self.hosts.where(F.col("name") == name))
            if name
            else self
        )

    def with_hosts(self) -> DataFrame:
        """Return the items with their host's name as ``host``."""
        return lookup_join(self.items, host_names(self.hosts), ["hostid"])

    def by_series(self, *columns: str) -> DataFrame:
        """Deduplicate items by ``host`` and ``item_key``, keeping the oldest (lowest ID)."""
        return first_row(
            self.with_hosts().select(*SERIES_KEY, "itemid", *columns),
            SERIES_KEY,
            ["itemid"],
        )

    def describe(self, history: DataFrame, *columns: str) -> DataFrame:
        """Inner join ``history`` to these items, adding ``host`` and the given item columns."""
        return lookup_join(
            history, self.with_hosts().select("itemid", *columns, "host"), ["itemid"]
        )


def expand_item_macros(catalog: Catalog) -> DataFrame:
    """Expand host macros in keys and names, then ``$1`` in names to the key's first parameter."""

    def expand_host_macros(column: str) -> Column:
        return fill_macro(fill_macro(column, "{HOST.NAME}", "host"), "{HOST.IP}", "ip")

    hosts = catalog.hosts.select("hostid", F.col("name").alias("host"), "ip")
    rendered_key = expand_host_macros("item_key")
    return lookup_join(catalog.items, hosts, ["hostid"]).select(
        "itemid",
        "host",
        rendered_key.alias("rendered_key"),
        fill_macro(
            expand_host_macros("name"), "$1", first_parameter(rendered_key)
        ).alias("label"),
    )


def render_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each item's display key and label, with macros expanded."""
    return expand_item_macros(Catalog.read(spark, source))
