"""Helpers to parse item keys like ``system.memory[free,kb]`` and expand key and name macros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import ColumnOrName


def first_parameter(item_key: ColumnOrName) -> Column:
    """Extract the key's first bracketed parameter, or an empty string if it has none."""
    return F.regexp_extract(item_key, r"\[([^,\]]*)", 1)


def parameter_text(item_key: ColumnOrName) -> Column:
    """Extract the text between the key's first ``[`` and last ``]``; null without brackets."""
    return F.get(F.regexp_extract_all(item_key, F.lit(r"(?s)\[(.*)\]")), 0)


def fill_macro(text: ColumnOrName, macro: str, value: ColumnOrName) -> Column:
    """Replace every literal occurrence of a macro. A null value leaves the text unchanged."""
    return F.replace(text, F.lit(macro), F.coalesce(value, F.lit(macro)))
