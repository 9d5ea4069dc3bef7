SELECT DISTINCT w.workspace_id, w.display_name AS workspace_name,
       coalesce(w.description, '') AS workspace_description,
       coalesce(w.capacity_id, '') AS capacity_id,
       coalesce(w.capacity_region, '') AS capacity_region,
       principal_id AS user_uuid, principal.kind AS user_type, role_name,
       if(principal_id IS NULL, NULL, coalesce(principal.display_name, '')) AS display_name,
       if(user_type = 'Group', coalesce(principal.group_details.group_type, ''), NULL)
           AS group_type,
       if(user_type = 'Group', coalesce(principal.group_details.email, ''), NULL) AS email,
       if(user_type = 'User', coalesce(principal.user_details.user_principal_name, ''), NULL)
           AS user_principal_name,
       if(user_type = 'ServicePrincipal',
          coalesce(principal.service_principal_details.app_id, ''), NULL) AS app_id
FROM workspaces w
LEFT JOIN role_assignments r ON r.scope_id = w.workspace_id AND r.scope_kind = 'workspace'
