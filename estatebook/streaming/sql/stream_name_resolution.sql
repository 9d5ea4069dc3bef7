SELECT reference_id, asked_at, kind, resolution, resolved_id
FROM resolve_tenant_names JOIN name_references USING (reference_id, kind)
