SELECT workspace_id, item_type, display_name, item_id, description,
       coalesce(folder_id, '') AS folder_id,
       if(item_type = 'Lakehouse', item_properties.sql_endpoint.connection_string, NULL)
           AS sql_endpoint_connection_string,
       if(item_type = 'Lakehouse', item_properties.sql_endpoint.endpoint_id, NULL)
           AS sql_endpoint_id,
       if(item_type = 'Warehouse', item_properties.connection_string, NULL) AS connection_string
FROM catalog_items
WHERE item_type IN ('Lakehouse', 'Warehouse') AND coalesce(display_name NOT ILIKE '%staging%', true)
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, item_type, display_name ORDER BY list_pos DESC, item_id DESC) = 1
