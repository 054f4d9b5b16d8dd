"""Structured Streaming jobs. Each produces the same final result as its batch counterpart."""

from fleetlens.streaming.alerts import stream_alerts, stream_cluster_alerts
from fleetlens.streaming.disks import stream_disk_performance
from fleetlens.streaming.feed import (
    stream_discard_unchanged,
    stream_downsample,
    stream_ingest,
    stream_latest,
    stream_rates,
    stream_silence,
    stream_threshold_problems,
)
from fleetlens.streaming.reports import stream_reports

__all__ = [
    "stream_alerts",
    "stream_cluster_alerts",
    "stream_discard_unchanged",
    "stream_disk_performance",
    "stream_downsample",
    "stream_ingest",
    "stream_latest",
    "stream_rates",
    "stream_reports",
    "stream_silence",
    "stream_threshold_problems",
]
