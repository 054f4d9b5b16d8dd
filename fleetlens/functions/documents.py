"""Strict parsing of JSON from external systems.

``from_json`` coerces numbers to strings and ignores trailing content after the first value.
Telemetry is often truncated or has the wrong types, so this module parses documents as variants.
Declare type-sensitive fields as ``variant`` in the schema and check them with
:func:`variant_as_type`.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import ColumnOrName, to_column, let
from fleetlens.session import set_default_conf

# JSON writer options: keep null fields and write UTC timestamps with microsecond precision.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_END_SENTINEL = "end of document"
_ROOT = "$[0]"
_PATH = r"^\$(\.[^.\[]+|\[\d{1,9}\])*\z"
_VARIANT_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "bigint": "BIGINT"}


def parse_json(text: ColumnOrName) -> Column:
    """Parse text into a variant for the helpers below; null unless it is exactly one JSON value.

    The text is wrapped in an array, followed by a sentinel. Trailing content either invalidates
    the array or displaces the sentinel. The wrapper is kept, as unwrapping would copy everything.

    Valid JSON may contain duplicate keys, in which case the last value is used. Spark only allows
    this through a session config, which this function sets as a side effect.
    """
    set_default_conf(
        SparkSession.active(), "spark.sql.variant.allowDuplicateKeys", "true"
    )
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return let(
        wrapped,
        lambda x: F.when(F.try_variant_get(x, "$[1]", "string") == _END_SENTINEL, x),
    )


def read_json(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON document with the given schema. Values that do not match it become null."""
    return F.try_variant_get(parse_json(text), _ROOT, schema)


def variant_as_type(value: ColumnOrName, data_type: str) -> Column:
    """Cast a variant to ``string``, ``boolean``, ``bigint`` or ``double``; null on type mismatch.

    Any number is accepted as a ``double``.
    """
    actual_type = F.schema_of_variant(value)
    if data_type == "double":
        type_matches = ~actual_type.isin("STRING", "BOOLEAN")
    else:
        type_matches = actual_type == _VARIANT_TYPES[data_type]
    return F.when(type_matches, to_column(value).try_cast(data_type))


def scalar_at(parsed: Column, path: Column) -> Column:
    """Extract the scalar at a JSON path such as ``$.wal.files[0]`` as a string.

    The path may vary per row. Returns null if it is malformed or does not resolve to a string,
    number or boolean.
    """

    def scalar_to_string(value: Column) -> Column:
        type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
        return F.when(~type_name.isin("OBJECT", "ARRAY"), value.try_cast("string"))

    extracted = F.try_variant_get(
        parsed, F.overlay(path, F.lit(_ROOT), 1, 1), "variant"
    )
    return let(F.when(path.rlike(_PATH), extracted), scalar_to_string)


def to_json(value: Column, ascii_only: bool = False) -> Column:
    """Serialize a struct or array to JSON, keeping nulls and optionally escaping non-ASCII."""
    return F.to_json(
        value, {**WRITE_OPTIONS, "writeNonAsciiCharacterAsCodePoint": ascii_only}
    )
