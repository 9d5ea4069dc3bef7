SELECT scope_id, scope_kind, principal_id, role_name,
       principal.kind AS principal_kind,
       principal.display_name AS principal_display_name,
       principal.group_details.group_type AS principal_group_details_group_type,
       principal.group_details.email AS principal_group_details_email,
       principal.user_details.user_principal_name AS principal_user_details_user_principal_name,
       principal.service_principal_details.app_id AS principal_service_principal_details_app_id
FROM role_assignments
