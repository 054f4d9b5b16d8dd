"""Job registry. Each job takes ``(spark, source)`` and keyword options and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlens import streaming
from fleetlens.plans import (
    alerts,
    catalog,
    clusters,
    disks,
    history,
    locks,
    logs,
    nodes,
    panels,
    sessions,
    statements,
)

_PACKAGES = (
    sessions,
    locks,
    statements,
    panels,
    disks,
    nodes,
    alerts,
    history,
    catalog,
    clusters,
    logs,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in _PACKAGES for name in package.__all__
}
