"""Block device discovery and performance."""

from fleetlens.plans.disks.discovery import (
    device_lifecycle,
    discover_disks,
    sync_discovered_items,
)
from fleetlens.plans.disks.performance import (
    disk_graphs,
    disk_performance,
    io_waits_with_disk_load,
)
from fleetlens.plans.disks.retirement import retire_lost_disk_items

__all__ = [
    "device_lifecycle",
    "discover_disks",
    "disk_graphs",
    "disk_performance",
    "io_waits_with_disk_load",
    "retire_lost_disk_items",
    "sync_discovered_items",
]
