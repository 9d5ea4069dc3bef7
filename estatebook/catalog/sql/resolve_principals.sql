SELECT reference_id, r.kind,
       if(reference_uuid IS NULL, 'name_to_id', 'id_to_name') AS direction,
       object_id IS NOT NULL AS found, object_id AS principal_id, name AS principal_name
FROM classified_references r
LEFT JOIN (SELECT *, if(kind = 'user', user_principal_name, display_name) AS name
           FROM tenant_objects) o
       ON o.kind = r.kind AND reference_text = if(reference_uuid IS NULL, name, object_id)
WHERE r.kind IN ('user', 'group', 'application', 'service_principal')
QUALIFY row_number() OVER (PARTITION BY reference_id ORDER BY list_pos, object_id) = 1
