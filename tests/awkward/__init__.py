"""A small synthetic tenant made up mostly of edge cases.

All data is generated for the tests: tokens are fake and text is intentionally malformed.
Generation is seeded, so the same seed always produces the same rows.
"""

from tests.awkward import calls, catalog, checkouts, refreshes, releases
from tests.awkward.dice import RandomDataGenerator

# Columns that are nullable but rarely null.
_NULLABLE_COLUMNS = {
    "workspaces": "description capacity_id domain_id",
    "tenant_objects": "display_name user_principal_name stages",
    "folders": "parent_folder_id",
    "catalog_items": "display_name description folder_id item_properties shortcuts",
    "item_definitions": "definition_files",
    "parameter_values": "parameter_value parameter_type",
    "name_references": "scope_text reference_text",
    "api_responses": "item_id headers body",
    "model_metadata": "table_id object_name refreshed_time modified_time",
    "refreshes": "refresh_type start_time end_time refresh_status error_code",
    "release_operations": "source_stage_id start_time end_time operation_status steps",
}
_TABLES_WITHOUT_DUPLICATES = (
    "repo_files",
    "parameter_values",
    "name_references",
    "support_files",
)


def add_edge_cases(tables, seed):
    """Return the tables with edge-case rows, random nulls and duplicates added, then shuffled."""
    rng = RandomDataGenerator(seed)
    items = list(catalog.items(rng))
    files = list(checkouts.repo_files(rng))
    edge_cases = {
        "workspaces": catalog.workspaces(rng),
        "tenant_objects": catalog.tenant_objects(rng),
        "role_assignments": catalog.role_assignments(rng),
        "folders": catalog.folders(rng),
        "catalog_items": items,
        "item_definitions": catalog.generate_definitions(rng, items),
        "repo_files": files,
        "parameter_values": checkouts.parameter_values(rng, files),
        "name_references": catalog.name_references(rng),
        "api_responses": calls.api_responses(rng),
        "model_metadata": refreshes.model_metadata(rng),
        "refreshes": refreshes.generate_refresh_observations(rng),
        "support_files": releases.support_files(rng, tables),
        "release_operations": releases.generate_operations(rng, tables),
    }
    return {
        name: _inject_nulls_and_duplicates(rng, name, [*rows, *edge_cases[name]])
        for name, rows in tables.items()
    }


def _inject_nulls_and_duplicates(rng, table, rows):
    nullable_columns = _NULLABLE_COLUMNS.get(table, "").split()
    # Inject nulls before duplicating rows so that duplicates stay identical.
    distinct_rows = {repr(row): row for row in rows}.values()
    rows = [
        row | {name: None for name in nullable_columns if rng.chance(0.01)}
        for row in distinct_rows
    ]
    if table not in _TABLES_WITHOUT_DUPLICATES:
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows
