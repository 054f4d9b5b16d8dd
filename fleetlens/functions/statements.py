"""Predicates on SQL statement text.

The four filters intentionally differ because each serves a different report. None trims whitespace
or checks word boundaries: ``settle`` matches the prefix ``set``, and ``select`` does not match
after a leading space. All four filter out null text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.columns import ColumnOrName, to_column

# Leading keywords of the statements that collectors and dashboard panels count as workload.
WORK_PREFIXES = ("select", "with", "insert", "update", "delete", "create")
PANEL_PREFIXES = (*WORK_PREFIXES, "drop")

# Transaction and session control keywords, matched as prefixes or as whole statements.
CONTROL_PREFIXES = ("commit", "end", "begin", "show", "set")
CONTROL_STATEMENTS = ("begin", "commit", "end", "rollback", "set")


def _starts_with(
    query: ColumnOrName, prefixes: Sequence[str], any_case: bool = True
) -> Column:
    return to_column(query).rlike(
        f"{'(?i)' if any_case else ''}^(?:{'|'.join(prefixes)})"
    )


def is_work_statement(query: ColumnOrName = "query") -> Column:
    """Check whether the activity collector reports this statement."""
    return _starts_with(query, WORK_PREFIXES)


def is_panel_statement(query: ColumnOrName = "query", any_case: bool = False) -> Column:
    """Check whether the dashboard panels, which read lowercased dumps, show this statement."""
    return _starts_with(query, PANEL_PREFIXES, any_case)


def lacks_control_prefix(query: ColumnOrName = "query") -> Column:
    """Check that the query is non-empty and does not start with a control prefix."""
    return (to_column(query) != "") & ~_starts_with(query, CONTROL_PREFIXES)


def is_not_bare_control(query: ColumnOrName = "query") -> Column:
    """Check that the query is not a standalone control keyword; ``set x = 1`` passes."""
    return ~F.lower(query).isin(*CONTROL_STATEMENTS)
