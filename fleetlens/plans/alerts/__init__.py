"""Alert rules and the problems they raise."""

from fleetlens.plans.alerts.problems import (
    alert_agent_unreachable,
    alert_collector_broken,
    alert_config_changed,
    alert_member_unreachable,
    alert_members_changed,
    alert_no_data,
    alert_node_down,
    cluster_alerts,
    problems_by_host_group,
)
from fleetlens.plans.alerts.thresholds import (
    align_last_value,
    rolling_extremes,
    threshold_breaches,
    threshold_problems,
)

__all__ = [
    "alert_agent_unreachable",
    "alert_collector_broken",
    "alert_config_changed",
    "alert_member_unreachable",
    "alert_members_changed",
    "alert_no_data",
    "alert_node_down",
    "align_last_value",
    "cluster_alerts",
    "problems_by_host_group",
    "rolling_extremes",
    "threshold_breaches",
    "threshold_problems",
]
