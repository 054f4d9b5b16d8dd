"""Statement cost reports based on cumulative statement statistics."""

from fleetlens.plans.statements.load import (
    fleet_top_statements,
    statement_interval_load,
)
from fleetlens.plans.statements.reports import (
    collect_statement_dump,
    costliest_statements_now,
    slowest_statements,
    top_statements_integer,
)

__all__ = [
    "collect_statement_dump",
    "costliest_statements_now",
    "fleet_top_statements",
    "slowest_statements",
    "statement_interval_load",
    "top_statements_integer",
]
