"""Item lineage and impact analysis."""

from estatebook.lineage.connections import connection_usage
from estatebook.lineage.impact import downstream_impact, refresh_waves, workspace_groups
from estatebook.lineage.links import dependency_audit, item_dependencies

__all__ = [
    "connection_usage",
    "dependency_audit",
    "downstream_impact",
    "item_dependencies",
    "refresh_waves",
    "workspace_groups",
]
