"""Leadership and backups of failover clusters."""

from fleetlens.plans.clusters.backups import (
    backup_compliance,
    backup_gaps,
    backup_retention,
    backups_off_leader,
)
from fleetlens.plans.clusters.failovers import failover_audit
from fleetlens.plans.clusters.leadership import leader_timeline, leaderless_periods

__all__ = [
    "backup_compliance",
    "backup_gaps",
    "backup_retention",
    "backups_off_leader",
    "failover_audit",
    "leader_timeline",
    "leaderless_periods",
]
