"""Tests for reporting and extraction jobs, using small inputs and hand-computed results."""

from estatebook import api, catalog, definitions, exports, lineage, refreshes, templates
from tests.support import (
    at,
    api_call,
    definition_fetch,
    folder,
    item,
    repo_file,
    role,
    collect_sorted_rows,
    tenant_object,
    workspace,
)


def test_default_pool_is_first_name_match_in_latest_listing(spark, landing):
    settings = {
        "pool": {"defaultPool": {"name": "P"}},
        "job": {"sessionTimeoutInMinutes": "20"},
    }
    settings["environment"] = {"runtimeVersion": "1.3"}
    first_match = {
        "id": "b",
        "name": "P",
        "nodeSize": "Large",
        "autoScale": {"maxNodeCount": 4},
    }
    pools = [{"id": "a", "name": "p"}, first_match, {"id": "c", "name": "P"}]
    responses = [
        api_call("compute_settings", "older", 0, {}),
        api_call("compute_settings", "latest", 0, settings, 1),
        api_call("compute_settings", "failed", 0, {}, 2, ok=False),
        api_call("pools", "old", 0, {"value": [{"id": "x", "name": "P"}]}),
        api_call("pools", "new", 0, {"value": pools}, 1),
    ]
    landing.add("api_responses", responses)
    expected = [("w", "P", "1.3", None, 3, "b", "Large", 4)]
    assert collect_sorted_rows(api.compute_settings(spark, landing.root)) == expected


def test_git_sync_lag_starts_at_first_check_after_last_sync(spark, landing):
    commit_pairs = [("a", "b"), ("b", "b"), ("", ""), ("", "c")]
    checks = [
        api_call(
            "git_status", "r", n, {"workspaceHead": head, "remoteCommitHash": remote}, n
        )
        for n, (head, remote) in enumerate(commit_pairs)
    ]
    landing.add("api_responses", checks * 2)
    expected = [("w", at(3), "c", None, False, at(2), 4)]
    assert collect_sorted_rows(api.git_sync_state(spark, landing.root)) == expected


def test_legacy_dataflow_usage_reports_latest_run_and_servers(spark, landing):
    dataflows = [{"objectId": "d", "name": "Used"}, {"objectId": "e", "name": "Unread"}]
    runs = [("2", "Failed"), ("10", "Failed"), ("2", "Success"), (None, "failed")]
    runs = [{"startTime": start, "status": status} for start, status in runs]
    sources = [
        {"connectionDetails": {"server": server}} for server in ("b", "B", "b", None)
    ]
    responses = [
        api_call("legacy_dataflows", "list", 0, {"value": dataflows}),
        api_call("legacy_transactions", "runs", 0, {"value": runs}, item_id="d"),
        api_call("legacy_datasources", "sources", 0, {"value": sources}, item_id="d"),
    ]
    landing.add("api_responses", responses)
    assert collect_sorted_rows(api.legacy_dataflow_usage(spark, landing.root)) == [
        ("w", "Unread", "e", None, None, None, None, None, None),
        ("w", "Used", "d", 4, 2, "2", "Failed", 4, "B,b"),
    ]


def test_access_review_counts_workspaces_where_principal_is_sole_admin(spark, landing):
    assignments = [
        "w p Admin",
        "x p Admin",
        "x q Admin",
        "w q Viewer",
        "deleted r Admin",
    ]
    landing.add(
        "role_assignments",
        [role(*assignment.split()) for assignment in assignments * 2],
    )
    landing.add("workspaces", [workspace("w", "W"), workspace("x", "X")])
    landing.add("catalog_items", [item(name, "Report", name) for name in "aab"])
    landing.add("tenant_objects", [tenant_object("p", "user")])
    assert collect_sorted_rows(catalog.access_review(spark, landing.root)) == [
        ("p", "Admin", 2, 2, 1, 2, True),
        ("q", "Admin", 2, 1, 0, 2, False),
    ]


def test_flatten_role_assignments_preserves_duplicates_and_blanks(spark, landing):
    group = {"kind": "Group", "display_name": " G ", "group_details": {"email": ""}}
    landing.add(
        "role_assignments", [role("w", "g", "Member") | {"principal": group}] * 2
    )
    expected = ("w", "workspace", "g", "Member", "Group", " G ", None, "", None, None)
    assert (
        collect_sorted_rows(catalog.flatten_role_assignments(spark, landing.root))
        == [expected] * 2
    )


def test_folder_rollup_counts_descendants(spark, landing):
    parents = {"a": None, "b": "a", "c": "b", "d": "a", "loop": "loop"}
    landing.add(
        "folders",
        [folder(folder_id, "Same", parent) for folder_id, parent in parents.items()],
    )
    items = [
        item(str(n), "Report", None, folder_id=folder_id)
        for n, folder_id in enumerate("acc")
    ]
    items.append(item("x", "Report", "X", folder_id="a", workspace_id="x"))
    landing.add("catalog_items", items)
    assert collect_sorted_rows(catalog.folder_rollup(spark, landing.root)) == [
        ("a", "w", 1, 3, 3, 2),
        ("b", "w", 0, 2, 1, 1),
        ("c", "w", 2, 2, 0, 0),
        ("d", "w", 0, 0, 0, 0),
    ]


def test_shortcuts_are_made_portable_and_resolved_to_origin(spark, landing):
    shortcuts_a = [
        ("far", "OneLake", "x", "b", "out", None),
        ("ring", "OneLake", "w", "a", "ring", None),
    ]
    shortcuts_b = [("out", "AmazonS3", "x", None, "bucket", "c")]
    shortcuts_b.append(("dead", "OneLake", "w", "b", "t", None))
    lakehouses = [item("a", "Lakehouse", "A", shortcuts=shortcuts_a)]
    lakehouses.append(
        item("b", "Lakehouse", "B", workspace_id="x", shortcuts=shortcuts_b)
    )
    landing.add("catalog_items", lakehouses * 2)

    metadata_df = catalog.shortcut_metadata(spark, landing.root)
    columns = "shortcut_path", "target_kind", "target_workspace_id", "artifact_type"
    assert collect_sorted_rows(metadata_df, *columns) == [
        ("dead", "oneLake", "w", None),
        ("far", "oneLake", "x", "Lakehouse"),
        ("out", "amazonS3", "x", None),
        ("ring", "oneLake", "00000000-0000-0000-0000-000000000000", "Lakehouse"),
    ]
    assert collect_sorted_rows(catalog.shortcut_origins(spark, landing.root)) == [
        ("a", 0, "external", 2, None, "bucket", "c"),
        ("a", 1, "loop", None, None, None, None),
        ("b", 0, "external", 1, None, "bucket", "c"),
        ("b", 1, "missing", 1, "b", "t", None),
    ]


def test_definition_changes_diffs_against_previous_valid_fetch(spark, landing):
    before = {"same": "1", "edited": "1", "old": "12"}
    after = {"same": "1", "edited": "2", "Old": ""}
    history = [
        definition_fetch("a", files, minute)
        for minute, files in enumerate([before, [], None, after])
    ]
    landing.add("item_definitions", history * 2)
    assert collect_sorted_rows(definitions.definition_changes(spark, landing.root)) == [
        ("a", at(3), "Old", at(0), "added", None, 0),
        ("a", at(3), "edited", at(0), "changed", 1, 1),
        ("a", at(3), "old", at(0), "removed", 2, None),
    ]


def copy_job(connection):
    source = {
        "typeProperties": {"database": "d"},
        "externalReferences": {"connection": connection},
    }
    sink_ids = {"workspaceId": "#{w}#", "artifactId": "STORE"}
    sink = {"linkedService": {"name": "n", "properties": {"typeProperties": sink_ids}}}
    copy_properties = {
        "source": {"datasetSettings": source},
        "sink": {"datasetSettings": sink},
    }
    nested = {
        "activities": [{"name": 7}, {"name": "S", "typeProperties": copy_properties}]
    }
    activities = [{"name": "Wait"}, {"name": "A", "typeProperties": nested}]
    return {"properties": {"activities": activities}}


def rows_without_file_key(df):
    return collect_sorted_rows(df.drop("workspace_id", "file_path"))


def test_nested_activities_keep_their_positions(spark, landing):
    landing.add(
        "repo_files", [repo_file("P.DataPipeline/pipeline-content.json", copy_job("c"))]
    )
    assert rows_without_file_key(
        templates.copy_activity_variables(spark, landing.root)
    ) == [
        (1, 0, "A", None, None, None, None, None, None, False),
        (1, 1, "A", "S", "d", "c", "n", "#{w}#", "STORE", True),
    ]


def test_destination_requires_lowercase_id_and_uses_highest_precedence_type(
    spark, landing
):
    text = 'shared A_DataDestination = let lakehouseId = "AB" in x;\n'
    text += (
        'shared É_1_DataDestination=let\n warehouseId="b-1", lakehouseId = "a"\nin\n y;'
    )
    landing.add("repo_files", [repo_file("F.Dataflow/mashup.pq", text)])
    expected = [(1, "É_1", "É_1_DataDestination", None, "a", "b-1", None, "Warehouse")]
    assert (
        rows_without_file_key(templates.dataflow_destinations(spark, landing.root))
        == expected
    )


def test_duplicate_model_parameter_keeps_first_position_and_last_value(spark, landing):
    text = 'Sql.Database("s", "#{db}#") expression A = #date(2025, 1, 2) expression P = "#{P}#"'
    text += ' expression A = "text" expression B = ""'
    landing.add(
        "repo_files", [repo_file("M.SemanticModel/definition/expressions.tmdl", text)]
    )
    assert rows_without_file_key(templates.model_parameters(spark, landing.root)) == [
        ("A", "#date(2025, 1, 2)", 0),
        ("B", "", 1),
        ("ServerEndpoint", "s", 2),
    ]


def test_notebook_parameters_reads_only_parameters_cell_and_orders_by_type(
    spark, landing
):
    cell = 'on = True\nn = 1.5\nlow = -1\nq = \'x=2\'\nt = f"{n}"\ns = "é"'
    text = f"before = 1\n# PARAMETERS CELL ***\n{cell}\n# METADATA\nafter = 1"
    landing.add("repo_files", [repo_file("N.Notebook/notebook-content.py", text)])
    assert rows_without_file_key(
        templates.notebook_parameters(spark, landing.root)
    ) == [
        (0, "s", "é", "string"),
        (1, "q", "x=2", "string"),
        (2, "n", "1.5", "numeric"),
        (3, "x", "2", "numeric"),
        (4, "on", "True", "boolean"),
    ]


def test_models_sharing_export_folder_are_aggregated_over_deduplicated_files(
    spark, landing
):
    names = {
        "a": "M",
        "b": "M",
        "c": "Unfetched",
        "d": "lake model",
        "e": "Staging",
        "f": "../Out",
    }
    models = [item(item_id, "SemanticModel", name) for item_id, name in names.items()]
    landing.add("catalog_items", [*models, item("l", "Lakehouse", "Lake")])
    landing.add(
        "item_definitions",
        [definition_fetch(item_id, {"both": "1", item_id: "22"}) for item_id in "adef"],
    )
    landing.add("item_definitions", [definition_fetch("b", {"both": "4444"})])
    assert collect_sorted_rows(exports.export_semantic_models(spark, landing.root)) == [
        ("w", "M.SemanticModel", 2, 2, 6),
        ("w", "Unfetched.SemanticModel", 1, 0, 0),
    ]


def test_connections_and_dependencies_are_validated_against_inventory(spark, landing):
    shortcuts = [{"connection_id": "c"}] * 2 + [{"connection_id": "deleted"}]
    shortcuts.append({"target_type": "OneLake", "target_item_id": "gone"})
    lakehouse = item("store", "Lakehouse", "L", workspace_id="p", shortcuts=shortcuts)
    landing.add(
        "catalog_items", [lakehouse, lakehouse, item("job", "DataPipeline", "J")]
    )
    landing.add(
        "item_definitions",
        [definition_fetch("job", {"pipeline-content.json": copy_job("c")})],
    )
    stages = [{"workspace_id": ws_id} for ws_id in ("w", None, "p")]
    connections = [
        tenant_object(conn_id, "connection", conn_id.upper(), parent_id="g")
        for conn_id in "cd"
    ]
    landing.add(
        "tenant_objects",
        [*connections, tenant_object("r", "release_chain", stages=stages)],
    )

    assert collect_sorted_rows(lineage.connection_usage(spark, landing.root)) == [
        ("c", "C", "g", 2, 1, 2, 2, "used"),
        ("d", "D", "g", 0, 0, 0, 0, "unused"),
        ("deleted", None, None, 1, 0, 1, 1, "missing"),
    ]
    assert collect_sorted_rows(lineage.dependency_audit(spark, landing.root)) == [
        ("gone", "store", "shortcut", None, "p", "missing_item"),
        ("job", "store", "copy_sink", "w", "p", "crosses_stages"),
    ]


def test_partitions_are_sorted_by_table_then_name_then_latest_refresh(spark, landing):
    def make_row(object_id, name, table_id=None, minute=None, model_id="m"):
        base_row = {
            "rowset": "PARTITIONS" if table_id else "TABLES",
            "model_id": model_id,
            "table_id": table_id,
        }
        return base_row | dict(
            object_id=object_id, object_name=name, refreshed_time=minute and at(minute)
        )

    tables = [make_row(1, "b"), make_row(2, "Z"), make_row(9, "A", model_id="other")]
    partitions = [
        make_row(3, "p", 9),
        make_row(4, "p", 1),
        make_row(5, "p", 1, 1),
        make_row(6, "p", 1, 2),
    ]
    landing.add("model_metadata", [*tables, *partitions, make_row(7, None, 2)] * 2)
    enriched_df = refreshes.model_partitions_enriched(spark, landing.root)
    expected = [(1, 7, "Z"), (2, 6, "b"), (3, 5, "b"), (4, 4, "b"), (5, 3, None)]
    assert (
        collect_sorted_rows(enriched_df, "sort_no", "partition_id", "table_name")
        == expected
    )


def test_refresh_health_counts_failures_since_last_completed_refresh(spark, landing):
    def make_snapshot(refresh_no, status, error_code=None, seen_minute=99):
        timestamps = {
            "start_time": at(refresh_no),
            "end_time": at(1.5 * refresh_no),
            "seen_at": at(seen_minute),
        }
        state = {"refresh_status": status, "error_code": error_code}
        return {"refresh_id": str(refresh_no), "model_id": "m"} | timestamps | state

    history = [
        make_snapshot(1, "Completed"),
        make_snapshot(2, "Failed", "b"),
        make_snapshot(3, "Completed"),
    ]
    history += [
        make_snapshot(4, "Failed", "a"),
        make_snapshot(5, "Cancelled"),
        make_snapshot(6, "Failed"),
    ]
    landing.add("refreshes", [*history, make_snapshot(6, "Completed", seen_minute=7)])
    expected = [("m", 5, 3, 0.6, 2, at(3), 60.0, "a")]
    assert (
        collect_sorted_rows(refreshes.refresh_health(spark, landing.root)) == expected
    )
