"""Parsing and analysis of database and failover-agent logs."""

from fleetlens.plans.logs.analysis import (
    failover_log_errors,
    logged_statement_shapes,
    slow_log_summary,
)
from fleetlens.plans.logs.events import log_events

__all__ = [
    "failover_log_errors",
    "log_events",
    "logged_statement_shapes",
    "slow_log_summary",
]
