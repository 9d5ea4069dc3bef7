SELECT lakehouse_id, shortcut_no, workspace_id, shortcut_path,
       lower(target_type[:1]) || target_type[2:] AS target_kind,
       if(target_type = 'OneLake' AND target_workspace_id = workspace_id,
          '00000000-0000-0000-0000-000000000000', target_workspace_id) AS target_workspace_id,
       target_item_id, target_path, connection_id, artifact_type
FROM typed_shortcuts
