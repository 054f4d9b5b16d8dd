"""Spark jobs that turn database fleet telemetry into reports, time series and alerts."""

__version__ = "0.1.0"
