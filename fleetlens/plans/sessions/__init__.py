"""Collection and analysis of session activity on each database host."""

from fleetlens.plans.sessions.collectors import (
    activity_full_dump,
    collect_activity_dump,
    collect_session_count,
    collect_session_reports,
    collect_statement_series,
    custom_metric,
)
from fleetlens.plans.sessions.loading import load_snapshots
from fleetlens.plans.sessions.profiles import (
    connection_saturation,
    distinct_statement_counts,
    frequent_statements,
    long_transactions,
    runtime_percentiles,
    wait_event_profile,
)
from fleetlens.plans.sessions.reports import (
    active_sessions,
    connection_counts,
    query_groups,
    wait_queries,
)
from fleetlens.plans.sessions.reviews import (
    host_activity_report,
    longest_statements_now,
)
from fleetlens.plans.sessions.workloads import host_workload_clusters

__all__ = [
    "active_sessions",
    "activity_full_dump",
    "collect_activity_dump",
    "collect_session_count",
    "collect_session_reports",
    "collect_statement_series",
    "connection_counts",
    "connection_saturation",
    "custom_metric",
    "distinct_statement_counts",
    "frequent_statements",
    "host_activity_report",
    "host_workload_clusters",
    "load_snapshots",
    "long_transactions",
    "longest_statements_now",
    "query_groups",
    "runtime_percentiles",
    "wait_event_profile",
    "wait_queries",
]
