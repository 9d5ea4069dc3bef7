"""Catalog jobs for folders, items, name resolution, shortcuts, configuration and access."""

from estatebook.catalog.access import access_review, flatten_role_assignments
from estatebook.catalog.config import item_config, storage_config, workspace_config
from estatebook.catalog.folders import folder_paths, folder_rollup
from estatebook.catalog.items import (
    catalog_records_export,
    item_paths,
    valid_semantic_models,
)
from estatebook.catalog.names import (
    resolve_branch_workspaces,
    resolve_item_names,
    resolve_principals,
    resolve_release_stages,
    resolve_tenant_names,
)
from estatebook.catalog.shortcuts import shortcut_metadata, shortcut_origins

__all__ = [
    "access_review",
    "catalog_records_export",
    "flatten_role_assignments",
    "folder_paths",
    "folder_rollup",
    "item_config",
    "item_paths",
    "resolve_branch_workspaces",
    "resolve_item_names",
    "resolve_principals",
    "resolve_release_stages",
    "resolve_tenant_names",
    "shortcut_metadata",
    "shortcut_origins",
    "storage_config",
    "valid_semantic_models",
    "workspace_config",
]
