"""Schemas of a tenant's raw tables. Explicit schemas avoid schema inference on every read."""

SCHEMAS = {
    "workspaces": """
        workspace_id string, list_pos bigint, display_name string, description string,
        capacity_id string, capacity_region string, domain_id string
    """,
    "tenant_objects": """
        object_id string, kind string, list_pos bigint, display_name string,
        user_principal_name string, parent_id string,
        stages array<struct<stage_id string, display_name string, workspace_id string>>
    """,
    "role_assignments": """
        scope_id string, scope_kind string, principal_id string, role_name string,
        principal struct<
            kind string, display_name string,
            group_details struct<group_type string, email string>,
            user_details struct<user_principal_name string>,
            service_principal_details struct<app_id string>>
    """,
    "folders": """
        folder_id string, workspace_id string, list_pos bigint, display_name string,
        parent_folder_id string
    """,
    "catalog_items": """
        item_id string, workspace_id string, list_pos bigint, item_type string,
        display_name string, description string, folder_id string,
        item_properties struct<
            connection_string string,
            sql_endpoint struct<connection_string string, endpoint_id string>>,
        shortcuts array<struct<
            shortcut_path string, target_type string, target_workspace_id string,
            target_item_id string, target_path string, connection_id string>>
    """,
    "item_definitions": """
        item_id string, workspace_id string, fetched_at timestamp_ntz,
        definition_files array<struct<file_path string, payload string, payload_type string>>
    """,
    "repo_files": "workspace_id string, file_path string, file_bytes binary",
    "parameter_values": """
        workspace_id string, item_path string, list_pos bigint, parameter_name string,
        parameter_value string, parameter_type string
    """,
    "name_references": """
        reference_id bigint, asked_at timestamp_ntz, kind string, scope_text string,
        reference_text string
    """,
    "api_responses": """
        request_id string, call_no int, dataset string, workspace_id string, item_id string,
        requested_at timestamp_ntz, landed_at timestamp_ntz, ok boolean, status_code int,
        headers array<struct<header_name string, header_value string>>, body string
    """,
    "model_metadata": """
        model_id string, rowset string, object_id bigint, table_id bigint, object_name string,
        refreshed_time timestamp_ntz, modified_time timestamp_ntz
    """,
    "refreshes": """
        refresh_id string, model_id string, workspace_id string, refresh_type string,
        start_time timestamp_ntz, end_time timestamp_ntz, refresh_status string,
        error_code string, seen_at timestamp_ntz
    """,
    "support_files": "workspace_id string, file_path string, file_bytes binary",
    "release_operations": """
        operation_id bigint, chain_id string, source_stage_id string, target_stage_id string,
        performed_by string, note string, start_time timestamp_ntz, end_time timestamp_ntz,
        operation_status string,
        steps array<struct<
            item_type string, display_name string, source_item_id string, target_item_id string,
            diff_state string, step_status string, error_code string>>,
        seen_at timestamp_ntz
    """,
}
