"""Lock contention, blocking and deadlock analysis."""

from fleetlens.plans.locks.chains import deadlock_groups, root_blockers
from fleetlens.plans.locks.conflicts import (
    blocked_sessions,
    lock_hotspots,
    lock_wait_episodes,
)

__all__ = [
    "blocked_sessions",
    "deadlock_groups",
    "lock_hotspots",
    "lock_wait_episodes",
    "root_blockers",
]
