"""Hosts, items and the templates they come from."""

from fleetlens.plans.catalog.hosts import register_host_groups
from fleetlens.plans.catalog.items import render_labels
from fleetlens.plans.catalog.templates import (
    import_template_items,
    import_template_triggers,
    trigger_ancestors,
)

__all__ = [
    "import_template_items",
    "import_template_triggers",
    "register_host_groups",
    "render_labels",
    "trigger_ancestors",
]
