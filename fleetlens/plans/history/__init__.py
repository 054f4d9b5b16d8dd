"""Metric sample lifecycle: ingestion, preprocessing, trends, models and retention."""

from fleetlens.plans.history.derived import (
    feed_downsampled,
    feed_rates,
    feed_silences,
    feed_thinned,
)
from fleetlens.plans.history.models import disk_space_forecast, metric_anomalies
from fleetlens.plans.history.views import history_range, latest_mapped_values

__all__ = [
    "disk_space_forecast",
    "feed_downsampled",
    "feed_rates",
    "feed_silences",
    "feed_thinned",
    "history_range",
    "latest_mapped_values",
    "metric_anomalies",
]
