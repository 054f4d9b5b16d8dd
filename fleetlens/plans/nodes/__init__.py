"""Cluster node health, derived from failover-agent responses."""

from fleetlens.plans.nodes.health import (
    clock_sync_status,
    collect_node_health,
    collect_replica_status,
    node_health_series,
)
from fleetlens.plans.nodes.readiness import (
    config_drift,
    failover_candidates,
    node_availability,
    sync_standby_gaps,
)

__all__ = [
    "clock_sync_status",
    "collect_node_health",
    "collect_replica_status",
    "config_drift",
    "failover_candidates",
    "node_availability",
    "node_health_series",
    "sync_standby_gaps",
]
