"""Readers for landed telemetry, all using explicit schemas."""
