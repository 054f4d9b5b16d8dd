"""Datasets for the dashboard panels, computed across all hosts."""

from fleetlens.plans.panels.dumps import (
    panel_activity,
    panel_activity_detail,
    panel_activity_positional,
    panel_statements_by_calls,
    panel_statements_by_cpu,
    panel_statements_positional,
    unpack_statement_dumps,
)
from fleetlens.plans.panels.pairing import (
    panel_by_application,
    panel_by_tag,
    panel_cross_paired,
)

__all__ = [
    "panel_activity",
    "panel_activity_detail",
    "panel_activity_positional",
    "panel_by_application",
    "panel_by_tag",
    "panel_cross_paired",
    "panel_statements_by_calls",
    "panel_statements_by_cpu",
    "panel_statements_positional",
    "unpack_statement_dumps",
]
