"""Import items, value maps and alert rules from template exports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.clocks import duration_seconds
from fleetlens.operators.graphs import shortest_paths
from fleetlens.operators.joins import lookup_join
from fleetlens.session import cached, resolve_output_folder, run_together
from fleetlens.sinks.appending import append_new
from fleetlens.sources.landed import read_table
from fleetlens.sources.templates import parse_exports


def _explode_with_position(
    df: DataFrame, array_col: Column | str, alias: str, outer: bool = False
) -> DataFrame:
    """Explode an array, tracking each element's index path within the export in ``place``."""
    explode = F.posexplode_outer if outer else F.posexplode
    path = F.col("place") if "place" in df.columns else F.array().cast("array<int>")
    return (
        df.select("*", explode(array_col).alias("_index", alias))
        .withColumn("place", F.array_append(path, F.zeroifnull("_index")))
        .drop("_index")
    )


def _explode_templates(parsed: DataFrame) -> DataFrame:
    roots = parsed.select("export_id", "export.version", "export.templates")
    return _explode_with_position(roots, "templates.template", "template").drop(
        "templates"
    )


def _item_columns(kind: str) -> list[Column | str]:
    def parse_step(step: Column) -> Column:
        parameter = F.coalesce(F.get(step["parameters"]["parameter"], 0), F.lit(""))
        return F.struct(step["type"].alias("type"), parameter.alias("parameter"))

    return [
        "export_id",
        "version",
        F.col("template.template").alias("template"),
        F.lit(kind).alias("kind"),
        F.col("item.key").alias("item_key"),
        "item.name",
        F.col("item.master_item.key").alias("master_key"),
        F.coalesce("item.value_type", F.lit("UNSIGNED")).alias("value_type"),
        (~F.col("item.trends").eqNullSafe("0")).alias("keep_trends"),
        duration_seconds("item.delay").alias("delay_seconds"),
        duration_seconds("item.history").alias("history_seconds"),
        F.coalesce(F.transform("item.preprocessing.step", parse_step), F.array()).alias(
            "steps"
        ),
        "place",
    ]


def extract_template_items(parsed: DataFrame) -> DataFrame:
    """Extract the items of every template in the parsed exports."""
    return _explode_with_position(
        _explode_templates(parsed), "template.items.item", "item"
    ).select(_item_columns("item"))


def extract_discovery_rules(parsed: DataFrame) -> DataFrame:
    """Extract the discovery rules of every template into a ``rule`` column."""
    return _explode_with_position(
        _explode_templates(parsed), "template.discovery_rules.discovery_rule", "rule"
    )


def extract_item_prototypes(rules: DataFrame) -> DataFrame:
    """Extract item prototypes from discovery rules, with the rule's key as ``rule_key``."""
    prototypes = _explode_with_position(
        rules, "rule.item_prototypes.item_prototype", "item"
    )
    return prototypes.select(
        *_item_columns("prototype"), F.col("rule.key").alias("rule_key")
    )


def extract_value_mappings(parsed: DataFrame) -> DataFrame:
    """Extract each mapping's ``value`` and ``label``; an empty map yields one row with both null.

    Version 5.2 stores value maps at the export root, and version 5.4 inside each template.
    """
    template_maps = F.transform(
        "export.templates.template", lambda template: template["valuemaps"]["valuemap"]
    )
    map_arrays = F.concat(
        F.array("export.value_maps.value_map"), F.coalesce(template_maps, F.array())
    )
    export_maps = parsed.select(
        "export_id", F.flatten(F.array_compact(map_arrays)).alias("maps")
    )
    maps = _explode_with_position(export_maps, "maps", "map")
    return _explode_with_position(
        maps, "map.mappings.mapping", "mapping", outer=True
    ).select(
        "export_id",
        F.col("map.name").alias("value_map"),
        "mapping.value",
        F.col("mapping.newvalue").alias("label"),
        "place",
    )


def extract_template_triggers(parsed: DataFrame) -> DataFrame:
    """Extract root-level and item-level triggers, with their dependency names as ``parents``."""
    root_triggers = parsed.select("export_id", "export.triggers")
    item_triggers = _explode_with_position(
        _explode_templates(parsed), "template.items.item", "item"
    ).select("export_id", "place", F.col("item.key").alias("item_key"), "item.triggers")
    triggers = _explode_with_position(
        item_triggers, "triggers.trigger", "trigger"
    ).unionByName(
        _explode_with_position(root_triggers, "triggers.trigger", "trigger"),
        allowMissingColumns=True,
    )
    team_tags = F.filter("trigger.tags.tag", lambda tag: tag["tag"] == "team")
    return triggers.select(
        "export_id",
        "trigger.name",
        "trigger.expression",
        "trigger.priority",
        "item_key",
        F.get(team_tags, 0)["value"].alias("team"),
        F.col("trigger.dependencies.dependency.name").alias("parents"),
        "place",
    )


def get_latest_definitions(df: DataFrame, key_col: str) -> DataFrame:
    """For each value of ``key_col``, return its rows from the latest export that contains it."""
    latest_exports = df.groupBy(key_col).agg(F.max("export_id").alias("export_id"))
    return lookup_join(df, latest_exports, [key_col, "export_id"], "left_semi")


def resolve_ancestors(triggers: DataFrame) -> DataFrame:
    """Return each trigger's direct and transitive dependencies with their shortest-path depth."""
    latest_triggers = get_latest_definitions(
        triggers.select("export_id", "name", "parents"), "name"
    )
    edges = latest_triggers.select(
        F.col("name").alias("src"), F.explode("parents").alias("dst")
    ).dropna()
    paths = shortest_paths(edges).where(F.col("src") != F.col("dst"))
    return paths.toDF("name", "ancestor", "depth")


def _import_tables(
    parsed: DataFrame, output: str, **tables: DataFrame
) -> list[DataFrame]:
    """Append new rows to the named tables and quarantine exports that failed to parse."""
    invalid_exports = parsed.where(F.col("export").isNull()).drop("export")
    table_writes = [
        partial(append_new, df, f"{output}/{name}", ["export_id", "place"])
        for name, df in tables.items()
    ]
    quarantine_write = partial(
        append_new, invalid_exports, f"{output}/export_quarantine", ["export_id"]
    )
    with cached(parsed):
        return run_together(parsed.sparkSession, *table_writes, quarantine_write)[:-1]


def import_template_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import the items, item prototypes and value maps of all parseable template exports.

    Returns the union of items and prototypes, with steps formatted as ``TYPE:PARAMETER|...``.
    """
    parsed = parse_exports(read_table(spark, source, "template_exports"))
    items, prototypes, _ = _import_tables(
        parsed,
        resolve_output_folder(spark, output),
        template_items=extract_template_items(parsed),
        item_prototypes=extract_item_prototypes(extract_discovery_rules(parsed)),
        value_maps=extract_value_mappings(parsed),
    )
    steps = F.transform(
        "steps",
        lambda step: F.concat(
            F.coalesce(step["type"], F.lit("")), F.lit(":"), step["parameter"]
        ),
    )
    all_items = items.unionByName(prototypes.drop("rule_key"))
    return all_items.withColumn("steps", F.array_join(steps, "|")).drop("place")


def import_template_triggers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Import the alert rules of all parseable template exports; expressions are kept as text.

    Returns one row per trigger and dependency, with a null ``parent`` if a trigger has none.
    """
    parsed = parse_exports(read_table(spark, source, "template_exports"))
    extracted_triggers = extract_template_triggers(parsed)
    trigger_parents = extracted_triggers.select(
        "export_id", F.col("place").alias("trigger_place"), "place", "parents"
    )
    triggers, dependencies = _import_tables(
        parsed,
        resolve_output_folder(spark, output),
        triggers=extracted_triggers.drop("parents"),
        trigger_dependencies=_explode_with_position(
            trigger_parents, "parents", "parent"
        ).drop("parents"),
    )
    parents = dependencies.select(
        "export_id", F.col("trigger_place").alias("place"), "parent"
    )
    return triggers.join(parents, ["export_id", "place"], "left").drop("place")


def trigger_ancestors(spark: SparkSession, source: str) -> DataFrame:
    """Resolve, across templates, every alert rule that can suppress each imported rule."""
    parsed = parse_exports(read_table(spark, source, "template_exports"))
    return resolve_ancestors(extract_template_triggers(parsed))
