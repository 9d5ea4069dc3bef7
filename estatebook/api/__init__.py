"""API call log processing: pagination, JSON flattening, operations, git status and redaction."""

from estatebook.api.compute import (
    compute_settings,
    environment_compute,
    workspace_pools,
)
from estatebook.api.flattening import dataset_columns, flatten_responses
from estatebook.api.git import git_pending_changes, git_sync_state, git_update_outcomes
from estatebook.api.legacy_dataflows import (
    legacy_dataflow_config,
    legacy_dataflow_usage,
)
from estatebook.api.listings import (
    catalog_change_log,
    catalog_merge,
    item_listing_ingest,
    listing_completeness,
)
from estatebook.api.operations import operation_outcomes
from estatebook.api.redaction import redact_request_headers

__all__ = [
    "catalog_change_log",
    "catalog_merge",
    "compute_settings",
    "dataset_columns",
    "environment_compute",
    "flatten_responses",
    "git_pending_changes",
    "git_sync_state",
    "git_update_outcomes",
    "item_listing_ingest",
    "legacy_dataflow_config",
    "legacy_dataflow_usage",
    "listing_completeness",
    "operation_outcomes",
    "redact_request_headers",
    "workspace_pools",
]
