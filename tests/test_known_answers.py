"""Test jobs on small inputs against hand-computed expected results."""

import pytest

from estatebook import Output, api, catalog, exports, plans, refreshes
from tests.support import (
    at,
    api_call,
    definition_fetch,
    flagged,
    folder,
    item,
    read_json_lines,
    definition_part,
    platform,
    repo_file,
    role,
    collect_sorted_rows,
    tenant_object,
    uid,
    workspace,
)


def land_references(landing, *references):
    """Add ``(kind, scope, text)`` references to the landing zone, with IDs starting at 0."""
    columns = "reference_id", "asked_at", "kind", "scope_text", "reference_text"
    rows = [
        dict(zip(columns, (ref_id, at(0), *ref)))
        for ref_id, ref in enumerate(references)
    ]
    landing.add("name_references", rows)


def collect_by_reference(df, *columns):
    return [row[1:] for row in collect_sorted_rows(df, "reference_id", *columns)]


def test_names_resolve_to_first_match_and_uuids_skip_lookup(spark, landing, output):
    landing.add(
        "workspaces", [workspace("b", "Shop"), workspace("a", "Shop", list_pos=1)]
    )
    landing.add("tenant_objects", [tenant_object("c", "capacity", "Shop")])
    braced_id = "{" + uid("unknown").upper() + "}"
    refs = [
        ("workspace", "Shop"),
        ("capacity", "Shop"),
        ("tag", braced_id),
        ("workspace", "Shop "),
    ]
    land_references(landing, *((kind, None, text) for kind, text in refs))
    result = catalog.resolve_tenant_names(spark, landing.root, output)
    expected = [("name", "b"), ("name", "c"), ("uuid", braced_id), ("unresolved", None)]
    assert collect_by_reference(result, "resolution", "resolved_id") == expected
    assert collect_sorted_rows(
        flagged(spark, output, "tenant_references"), "reference_text"
    ) == [("Shop ",)]


def test_items_and_folders_are_resolved_within_their_workspace(spark, landing, output):
    landing.add("workspaces", [workspace("w", "Shop")])
    landing.add("catalog_items", [item("r", "Report", "A"), item("n", "Notebook", "A")])
    landing.add("folders", [folder("f", "A")])
    refs = [("item", "A.Report"), ("Notebook", "A"), ("folder", "A"), ("item", "A")]
    land_references(
        landing, *((kind, "Shop", text) for kind, text in refs), ("Report", "Mill", "A")
    )
    result = catalog.resolve_item_names(spark, landing.root, output)
    expected = [("w", "r"), ("w", "n"), ("w", "f"), ("w", None), (None, None)]
    assert collect_by_reference(result, "workspace_id", "resolved_id") == expected
    assert collect_sorted_rows(
        flagged(spark, output, "item_references"), "reference_id"
    ) == [(3,), (4,)]


def test_users_resolve_by_principal_name_or_id(spark, landing, output):
    # This user is fictional.
    user = tenant_object(uid("u"), "user", "Kim", user_principal_name="kim@x.example")
    landing.add("tenant_objects", [user])
    refs = [
        ("user", "kim@x.example"),
        ("user", uid("u")),
        ("user", "Kim"),
        ("group", uid("u")),
    ]
    land_references(landing, *((kind, None, text) for kind, text in refs))
    result = catalog.resolve_principals(spark, landing.root, output)
    resolved = (uid("u"), "kim@x.example")
    assert (
        collect_by_reference(result, "principal_id", "principal_name")
        == [resolved] * 2 + [(None, None)] * 2
    )
    assert collect_sorted_rows(
        flagged(spark, output, "principal_references"), "reference_id"
    ) == [(2,), (3,)]


def test_duplicate_stage_name_resolves_to_first_stage(spark, landing):
    stages = [(stage, "Test", f"w{stage}") for stage in "12"]
    landing.add(
        "tenant_objects", [tenant_object("c", "release_chain", "Shop", stages=stages)]
    )
    land_references(landing, ("stage", "Shop", "Test"), ("stage", "Shop", "Live"))
    result = catalog.resolve_release_stages(spark, landing.root)
    assert collect_sorted_rows(result) == [
        (0, "c", 0, "1", "w1"),
        (1, "c", None, None, None),
    ]


def test_item_paths_use_folder_path_or_fall_back_to_root(spark, landing):
    landing.add(
        "folders", [folder("a", "A"), folder("b", "B", "a"), folder("o", "O", "gone")]
    )
    landing.add(
        "catalog_items", [item(f, "Report", "R", folder_id=f) for f in ("b", "o", "x")]
    )
    paths_df = catalog.item_paths(spark, landing.root)
    assert collect_sorted_rows(paths_df, "item_id", "folder_path", "item_path") == [
        ("b", "A/B", "A/B/R.Report"),
        ("o", "/O", "O/R.Report"),
        ("x", None, "R.Report"),
    ]


def test_config_keeps_last_item_per_name_and_excludes_default_and_staging_items(
    spark, landing, output
):
    endpoint = {"sql_endpoint": {"connection_string": "host", "endpoint_id": "e"}}
    items = [
        item("1", "Report", "R", list_pos=5),
        item("2", "Report", "R", folder_id="f"),
        item("3", "SemanticModel", "Big LAKE model"),
        item("4", "SemanticModel", "Own", folder_id="f"),
        item("5", "Lakehouse", "Lake", item_properties=endpoint),
        item("6", "Warehouse", "FlowStaging"),
    ]
    landing.add("catalog_items", items)
    catalog.item_config(spark, landing.root, output)
    entries = [
        (row["item_id"], row["folder_id"])
        for row in read_json_lines(output, "item_config")
    ]
    assert entries == [("1", ""), ("4", "f")]
    storage_df = catalog.storage_config(spark, landing.root, output)
    assert collect_sorted_rows(storage_df) == [
        ("w", "Lakehouse", "Lake", "5", None, "", "host", "e", None)
    ]
    assert list(read_json_lines(output, "storage_config")[0]) == storage_df.columns


def test_deploy_plan_orders_steps_by_item_type(spark, landing, output):
    folders = {
        "a/R.Report": "R",
        "z/N.Notebook": "N",
        "z/O.Notebook": "N",
        "X.Report": None,
    }
    files = [
        repo_file(f"src/{path}/.platform", platform(name))
        for path, name in folders.items()
    ]
    landing.add("repo_files", files)
    landing.add("catalog_items", [item("r", "Report", "R")])
    plan = plans.deploy_plan(spark, landing.root, output)
    assert collect_sorted_rows(
        plan, "step_no", "action", "item_id", "target_folder"
    ) == [
        (1, "create", None, "z"),
        (2, "update", None, "z"),
        (3, "skip", None, None),
        (4, "update", "r", "a"),
    ]
    assert collect_sorted_rows(flagged(spark, output, "deploy_plan"), "item_path") == [
        ("src/X.Report",)
    ]


def test_export_audit_counts_overwritten_and_rejected_files(spark, landing):
    landing.add(
        "catalog_items",
        [item("a", "Report", "R"), item("b", "Report", "R", list_pos=1)],
    )
    files = [
        definition_part("shared", "1"),
        definition_part("own", "2"),
        definition_part("/absolute", "3"),
    ]
    landing.add(
        "item_definitions",
        [definition_fetch("a", files), definition_fetch("b", files[:1])],
    )
    assert collect_sorted_rows(
        exports.export_audit(spark, landing.root).drop("workspace_id", "item_type")
    ) == [
        ("a", "incomplete", 1, 1, 1),
        ("b", "exported", 1, 0, 0),
    ]


def test_changes_are_logged_between_complete_listings_only(spark, landing):
    def make_listing(minute, names, token=None):
        entries = [{"id": name.lower(), "displayName": name} for name in names]
        return api_call(
            "items",
            str(minute),
            0,
            {"value": entries, "continuationToken": token},
            minute,
        )

    landing.add(
        "api_responses",
        [make_listing(1, "abc"), make_listing(2, "x", "more"), make_listing(3, "aBd")],
    )
    change_log = api.catalog_change_log(spark, landing.root)
    assert collect_sorted_rows(
        change_log, "item_id", "change", "old_value", "new_value"
    ) == [
        ("b", "renamed", "b", "B"),
        ("c", "deleted", "c", None),
        ("d", "created", None, "d"),
    ]


def test_pending_remote_and_workspace_changes_use_latest_git_status(spark, landing):
    report = {"itemMetadata": {"itemType": "Report"}}
    changes = [report | {"remoteChange": "Added"}] * 2 + [
        report | {"workspaceChange": "Modified"}
    ]
    calls = [
        api_call("git_status", "r", n, {"changes": changes[: 2 * n + 1]}, n)
        for n in (0, 1)
    ]
    landing.add("api_responses", calls)
    assert collect_sorted_rows(api.git_pending_changes(spark, landing.root)) == [
        ("w", at(1), "Report", "Added", None, 2),
        ("w", at(1), "Report", None, "Modified", 1),
    ]


def test_pools_are_flattened_and_joined_to_environments(spark, landing):
    pool = {
        "id": "p",
        "name": "Big",
        "nodeSize": "Large",
        "autoScale": {"maxNodeCount": 9},
    }
    compute = {"instancePool": {"name": "Big"}, "driverCores": 8}
    calls = [
        api_call("pools", "old", 0, {"value": [pool | {"id": "gone"}]}),
        api_call("pools", "new", 0, {"value": [pool]}, 1),
        api_call("environment_compute", "e", 0, compute, item_id="env"),
    ]
    landing.add("api_responses", calls)
    pools = api.workspace_pools(spark, landing.root)
    assert collect_sorted_rows(pools, "id", "autoScale_maxNodeCount") == [("p", 9)]
    environments = api.environment_compute(spark, landing.root)
    assert collect_sorted_rows(environments, "environment_id", "pool_id", "cores") == [
        ("env", "p", 8)
    ]


def test_only_pinned_libraries_are_listed(spark, landing):
    environment_yaml = (
        "dependencies:\n  - pip:\n      - kit==1.0\n      - loose\n      - tool==2"
    )
    landing.add("catalog_items", [item("e", "Environment", "E")])
    path = "Libraries/PublicLibraries/environment.yaml"
    landing.add("item_definitions", [definition_fetch("e", {path: environment_yaml})])
    libraries = plans.environment_libraries(spark, landing.root)
    assert collect_sorted_rows(libraries) == [
        ("e", 0, "w", "kit", "1.0"),
        ("e", 1, "w", "tool", "2"),
    ]


def test_stale_tables_are_grouped_into_one_refresh_request_per_model(
    spark, landing, output
):
    rows = []
    for table_id, (name, time) in enumerate(
        {"Old": at(0), "Never": None, "New": at(20_000)}.items()
    ):
        table = {
            "model_id": "m",
            "rowset": "TABLES",
            "object_id": table_id,
            "object_name": name,
        }
        partition = {
            "rowset": "PARTITIONS",
            "object_id": table_id + 9,
            "table_id": table_id,
        }
        rows += [table, table | partition | {"refreshed_time": time}]
    landing.add("model_metadata", rows)
    assert collect_sorted_rows(
        refreshes.stale_refresh_requests(spark, landing.root, output)
    ) == [("m", 2)]
    (request,) = read_json_lines(output, "refresh_requests")
    assert request["body"]["objects"] == [{"table": "Never"}, {"table": "Old"}]
    assert request["body"]["commitMode"] == "Transactional"


def test_domain_roles_are_inherited_and_determine_workspace_assignment(
    spark, landing, output
):
    domains = [
        tenant_object("top", "domain"),
        tenant_object("sub", "domain", parent_id="top"),
    ]
    grants = [
        ("top", "p", "Admin"),
        ("top", "q", "Contributor"),
        ("sub", "p", "Contributor"),
    ]
    landing.add("tenant_objects", domains)
    landing.add("role_assignments", [role(*grant, "domain") for grant in grants])
    landing.add("role_assignments", [role("w", "p", "Admin")])
    landing.add("workspaces", [workspace("w", "Shop"), workspace("x", "Mill")])

    role_plan = plans.subdomain_role_sync(spark, landing.root, output)
    assert collect_sorted_rows(role_plan, "principal_id", "action") == [
        ("p", "update"),
        ("q", "add"),
    ]
    domain_plan = plans.domain_assignment_plan(spark, landing.root, output)
    assert collect_sorted_rows(domain_plan, "workspace_id", "domain_id") == [
        ("w", "top"),
        ("x", None),
    ]
    assert collect_sorted_rows(
        flagged(spark, output, "domain_assignments"), "workspace_id"
    ) == [("x",)]


def test_workspaces_on_same_capacity_are_assigned_to_same_domain(
    spark, landing, output
):
    kinds = {"c": "capacity", "d": "domain", "e": "domain"}
    landing.add(
        "tenant_objects",
        [tenant_object(obj_id, kinds[obj_id], obj_id.upper()) for obj_id in kinds],
    )
    assignments = zip("12345", "ccccx", ["d", "d", "e", None, "e"])
    landing.add(
        "workspaces",
        [workspace(w, w, capacity_id=c, domain_id=d) for w, c, d in assignments],
    )

    def assign_domains(**options):
        result = plans.domain_assignment_by_capacity(
            spark, landing.root, output, **options
        )
        stored_rows = (
            Output(spark, output).read("workspaces").sort("workspace_id").collect()
        )
        actions = [row.action for row in result.sort("workspace_id").collect()]
        return actions, "".join(row.domain_id for row in stored_rows)

    assert assign_domains() == (
        ["keep", "keep", "override", "assign", "untouched"],
        "dddde",
    )
    assert assign_domains(mapping={"E": ["c"], "d": ["x"]}) == (
        ["override"] * 4 + ["untouched"],
        "eeeee",
    )
    with pytest.raises(ValueError, match="no such domain: F"):
        assign_domains(mapping={"F": ["c"]})


def test_connection_role_sync_deduplicates_grants_and_skips_conflicts(
    spark, landing, output
):
    desired_roles = {
        "a": [
            {"user_uuid": "p"},
            {"user_uuid": "q", "role": "Owner"},
            {"role": "Owner"},
        ],
        "b": [{"user_uuid": "p"}, {"user_uuid": "q"}],
        "idle": [{"user_uuid": "p"}],
        "cut": "[{",
    }
    files = [
        repo_file("connections_roles.json", entries, ws_id)
        for ws_id, entries in desired_roles.items()
    ]
    lakehouse = item("", "Lakehouse", "L", shortcuts=[{"connection_id": "c"}])
    landing.add("support_files", files)
    landing.add(
        "catalog_items", [lakehouse | {"item_id": w, "workspace_id": w} for w in "ab"]
    )
    landing.add("tenant_objects", [tenant_object("c", "connection")])
    landing.add("role_assignments", [role("c", "other", "Owner", "connection")])

    plan = plans.connection_role_sync(spark, landing.root, output).sort(
        "workspace_id", "entry_no"
    )
    expected_actions = [
        "add",
        "conflict",
        "invalid",
        "add",
        "conflict",
        "no_connection",
    ]
    assert [row.action for row in plan.collect()] == expected_actions
    assert flagged(spark, output, "connection_role_plan").count() == 4
    stored_df = Output(spark, output).read("role_assignments").drop("principal")
    expected = [("c", "connection", "other", "Owner"), ("c", "connection", "p", "User")]
    assert collect_sorted_rows(stored_df) == expected


def test_missing_workspace_is_provisioned_idempotently_with_capacity_and_roles(
    spark, landing, output
):
    mapping = {
        "dev": "-DEV",
        "short": "V",
        "main": "-PRD",
        "master": "-PRD",
        "none": "",
    }
    landing.add("workspaces", [workspace("w", "Shop-DEV", capacity_id="c")])
    landing.add("workspaces", [workspace("v", "ShopV")])
    landing.add(
        "support_files",
        [repo_file("branches.json", mapping, ws_id) for ws_id in ("w", "x")],
    )
    landing.add(
        "repo_files", [repo_file("workspaces_roles.json", [{"user_uuid": "p"}] * 2)]
    )

    assert collect_sorted_rows(
        plans.workspace_provisioning(spark, landing.root, output)
    ) == [
        ("Shop-DEV", "dev", 1, "w", "w", "keep", None, None),
        ("Shop-PRD", "main,master", 1, "w", None, "create", "c", 1),
        ("ShopV", "short", 1, "w", "v", "keep", None, None),
    ]
    rerun_plan = plans.workspace_provisioning(spark, landing.root, output)
    assert collect_sorted_rows(rerun_plan, "action") == [("keep",)] * 3
    assert collect_sorted_rows(
        flagged(spark, output, "branch_mappings"), "problem"
    ) == [("unknown_workspace",)]

    out = Output(spark, output)
    (new_workspace,) = (
        out.read("workspaces").filter("display_name = 'Shop-PRD'").collect()
    )
    grants = collect_sorted_rows(
        out.read("role_assignments"), "scope_id", "principal_id", "role_name"
    )
    assert (
        grants == [(new_workspace.workspace_id, "p", "Admin")]
        and new_workspace.capacity_id == "c"
    )


def test_release_is_summarized_and_checked_against_adjacent_refreshes(
    spark, landing, output
):
    def make_step(name, state, status="Succeeded", error=None):
        return "SemanticModel", name, name, name.upper(), state, status, error

    steps = [
        make_step("b", "New"),
        make_step("a", "Different"),
        make_step("c", "New", "Failed", "E1"),
        None,
    ]
    operation = {
        "operation_id": 1,
        "chain_id": "c",
        "source_stage_id": "s",
        "target_stage_id": "gone",
    }
    summary = {"operation_status": "Failed", "start_time": at(10), "end_time": at(10.5)}
    snapshots = [
        operation | {"steps": steps, "seen_at": at(11)},
        operation | summary | {"seen_at": at(12)},
    ]
    landing.add("release_operations", snapshots)
    landing.add(
        "tenant_objects", [tenant_object("c", "release_chain", stages=[("s", "", "w")])]
    )

    assert collect_sorted_rows(
        plans.release_operation_history(spark, landing.root, output)
    ) == [(1, "c", "w", None, None, at(10), 30.0, "failed", 4, 1, 1, "a,b", 1, "E1")]
    assert collect_sorted_rows(
        Output(spark, output).read("released_items"), "display_name"
    ) == [("a",), ("b",)]
    assert collect_sorted_rows(
        flagged(spark, output, "release_history"), "problem"
    ) == [("unknown_stage",)]

    columns = "refresh_id", "start_time", "end_time", "refresh_status"
    runs = [("1", 0, 1, "Failed"), ("2", 9, 10, "Completed"), ("3", 10.5, 11, "Failed")]
    rows = [
        dict(zip(columns, (n, at(start), at(end), status)))
        for n, start, end, status in runs
    ]
    landing.add(
        "refreshes", [row | {"model_id": "A", "seen_at": at(20)} for row in rows]
    )
    assert collect_sorted_rows(plans.release_refresh_check(spark, landing.root)) == [
        (1, "A", "2", "3", "broken", None),
        (1, "B", None, None, "unverified", None),
    ]
