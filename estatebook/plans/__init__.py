"""Plans for deploying checkouts to workspaces, and for releases, promotion, access and recovery."""

from estatebook.plans.capacities import capacity_assignment
from estatebook.plans.chains import release_chain_setup
from estatebook.plans.checkout_merges import checkout_merge
from estatebook.plans.deploy import deploy_all_items, deploy_plan
from estatebook.plans.domains import (
    domain_assignment_by_capacity,
    domain_assignment_plan,
    subdomain_role_sync,
)
from estatebook.plans.drift import definition_drift
from estatebook.plans.environments import (
    environment_libraries,
    environment_library_update,
)
from estatebook.plans.folders import deploy_folders
from estatebook.plans.gateways import model_gateway_binding
from estatebook.plans.history import release_operation_history, release_refresh_check
from estatebook.plans.legacy_dataflows import deploy_legacy_dataflows
from estatebook.plans.promotion import stage_promotion
from estatebook.plans.provisioning import workspace_provisioning
from estatebook.plans.references import promotion_references
from estatebook.plans.release import release_build
from estatebook.plans.restore import restore_deleted_items
from estatebook.plans.revocation import access_revocation
from estatebook.plans.roles import connection_role_sync, workspace_role_sync
from estatebook.plans.rollback import release_rollback
from estatebook.plans.shortcuts import shortcut_promotion
from estatebook.plans.stage_settings import promotion_settings
from estatebook.plans.stages import stage_comparison

__all__ = [
    "access_revocation",
    "capacity_assignment",
    "checkout_merge",
    "connection_role_sync",
    "definition_drift",
    "deploy_all_items",
    "deploy_folders",
    "deploy_legacy_dataflows",
    "deploy_plan",
    "domain_assignment_by_capacity",
    "domain_assignment_plan",
    "environment_libraries",
    "environment_library_update",
    "model_gateway_binding",
    "promotion_references",
    "promotion_settings",
    "release_build",
    "release_chain_setup",
    "release_operation_history",
    "release_refresh_check",
    "release_rollback",
    "restore_deleted_items",
    "shortcut_promotion",
    "stage_comparison",
    "stage_promotion",
    "subdomain_role_sync",
    "workspace_provisioning",
    "workspace_role_sync",
]
