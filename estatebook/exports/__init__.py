"""Export workspaces as source trees."""

from estatebook.exports.checkouts import export_templated_checkouts
from estatebook.exports.folders import export_folder_tree
from estatebook.exports.items import (
    export_all_items,
    export_audit,
    export_requested_items,
    export_semantic_models,
)
from estatebook.exports.legacy_dataflows import export_legacy_dataflows
from estatebook.exports.stores import export_lakehouses, export_warehouses

__all__ = [
    "export_all_items",
    "export_audit",
    "export_folder_tree",
    "export_lakehouses",
    "export_legacy_dataflows",
    "export_requested_items",
    "export_semantic_models",
    "export_templated_checkouts",
    "export_warehouses",
]
