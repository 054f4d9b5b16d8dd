"""Read and parse XML template exports of versions 5.2 and 5.4."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.fences import with_computed_once


def _array_schema(container: str, element: str, fields: str) -> str:
    """Build the DDL schema for an XML container with a repeated child element."""
    return f"{container} struct<{element}: array<struct<{fields}>>>"


_TAGS_SCHEMA = _array_schema("tags", "tag", "tag string, value string")
_DEPENDENCIES_SCHEMA = _array_schema("dependencies", "dependency", "name string")
_TRIGGER_SCHEMA = f"name string, expression string, priority string, {_TAGS_SCHEMA}, {_DEPENDENCIES_SCHEMA}"
_TRIGGERS_SCHEMA = _array_schema("triggers", "trigger", _TRIGGER_SCHEMA)
_STEP_SCHEMA = "type string, parameters struct<parameter: array<string>>"
_ITEM_SCHEMA = f"""
    name string, key string, delay string, history string, trends string, value_type string,
    master_item struct<key: string>, {_array_schema("preprocessing", "step", _STEP_SCHEMA)}, {_TRIGGERS_SCHEMA}
"""
_DISCOVERY_RULE_SCHEMA = (
    f"key string, {_array_schema('item_prototypes', 'item_prototype', _ITEM_SCHEMA)}"
)
_VALUE_MAP_SCHEMA = f"name string, {_array_schema('mappings', 'mapping', 'value string, newvalue string')}"
_TEMPLATE_SCHEMA = f"""
    template string,
    {_array_schema("items", "item", _ITEM_SCHEMA)},
    {_array_schema("discovery_rules", "discovery_rule", _DISCOVERY_RULE_SCHEMA)},
    {_array_schema("valuemaps", "valuemap", _VALUE_MAP_SCHEMA)}
"""
EXPORT_SCHEMA = f"""
    version string,
    {_array_schema("templates", "template", _TEMPLATE_SCHEMA)},
    {_TRIGGERS_SCHEMA},
    {_array_schema("value_maps", "value_map", _VALUE_MAP_SCHEMA)},
    _corrupt_record string
"""

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}

# Whitespace, comments and processing instructions: the content allowed around the root element.
_IGNORABLE_XML_PATTERN = r"(?:\s++|<!--.*?-->|<\?.*?\?>)*+"


def _ends_with_root(xml: Column) -> Column:
    """Check that only ignorable content follows the root element; ``from_xml`` skips this check."""
    root_tag = F.regexp_extract(
        xml,
        rf"(?s)^{_IGNORABLE_XML_PATTERN}(?:<!DOCTYPE[^>]*>)?{_IGNORABLE_XML_PATTERN}<([\w.:-]+)",
        1,
    )
    root_end_pattern = F.format_string(
        r"(?s)(?:</%1$s\s*>|<%1$s(?:\s[^>]*)?/>)(.*)", root_tag
    )
    return F.call_function("regexp_extract", xml, root_end_pattern).rlike(
        rf"(?s)^{_IGNORABLE_XML_PATTERN}\z"
    )


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse ``xml_text`` into an ``export`` column, which is null for null or malformed XML."""
    xml = F.regexp_replace("xml_text", "^\ufeff", "")
    parsed_df = with_computed_once(
        exports_df,
        export=F.when(
            _ends_with_root(xml), F.from_xml(xml, EXPORT_SCHEMA, _XML_OPTIONS)
        ),
    )
    is_valid = F.col("export._corrupt_record").isNull()
    return parsed_df.withColumn("export", F.when(is_valid, F.col("export")))


def read_export_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read a directory's ``.xml`` files into the ``template_exports`` schema.

    ``export_id`` is the file's modification time in milliseconds followed by a five-digit hash of
    its path, so newer exports have higher IDs.
    """
    files_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter="*.xml", recursiveFileLookup=True
    )
    modified_millis = F.unix_millis("_metadata.file_modification_time")
    export_id = modified_millis * 100_000 + F.pmod(
        F.xxhash64("_metadata.file_path"), F.lit(100_000)
    )
    return files_df.select(
        export_id.alias("export_id"),
        "_metadata.file_name",
        F.col("value").alias("xml_text"),
    )
