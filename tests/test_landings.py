"""Test that reruns on an existing output merge newly landed data without creating duplicates."""

import itertools
import random

import pytest

from estatebook import Output, plans
from estatebook.operators import merging
from estatebook.sources import tables as batch_tables
from estatebook.sources.tables import BatchTable
from tests.support import (
    assert_same_rows,
    read_batch_table,
    folder_size_bytes,
    definition_fetch,
    flagged,
    item,
    item_folder,
    platform,
    repo_file,
    role,
    collect_sorted_rows,
    tenant_object,
    unpack_definition,
    workspace,
)


def expected_merge(base, local, incoming):
    """Return the expected change state and resulting row for a three-way merge of one key."""
    if base is None:
        return ("pending", local) if incoming is None else ("landed", incoming)
    if incoming is None:
        return ("landed" if local is None else "overruled"), None
    if local is None:
        return ("pending", None) if incoming == base else ("overruled", incoming)
    merged = tuple(
        ours if theirs == old else theirs
        for old, ours, theirs in zip(base, local, incoming)
    )
    has_conflict = any(
        ours not in (old, new) for old, ours, new in zip(base, local, merged)
    )
    return (
        "pending" if merged != incoming else "overruled" if has_conflict else "landed"
    ), merged


def test_three_way_merge_handles_all_row_combinations(spark):
    rows = [None, *itertools.product([None, "a", "b"], repeat=2)]
    cases = [case for case in itertools.product(rows, repeat=3) if case[0] != case[1]]
    base_df, local_df, incoming_df = (
        spark.createDataFrame(
            [(key, *case[side]) for key, case in enumerate(cases) if case[side]],
            "key int, x string, y string",
        )
        for side in range(3)
    )
    changes = merging.build_changes(
        base_df, ["key"], local_df, base_df.join(local_df, "key", "left_anti")
    )
    reconciled_df = merging.reconcile_changes(changes, incoming_df, ["key"])

    expected = {key: expected_merge(*case) for key, case in enumerate(cases)}
    assert dict(collect_sorted_rows(reconciled_df, "key", "state")) == {
        k: v[0] for k, v in expected.items()
    }
    expected_rows = [(key, *row) for key, (_, row) in expected.items() if row]
    assert_same_rows(
        merging.apply_pending_changes(incoming_df, reconciled_df, ["key"]).collect(),
        expected_rows,
    )


def test_tombstoned_key_is_hidden_on_read_and_removed_by_compaction(
    spark, output, monkeypatch
):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key string, is_deleted boolean").coalesce(1)

    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 3)
    table = BatchTable(Output(spark, output), "t", make_batch().schema, ["key"])
    table.add(make_batch(("a", False), ("b", None)))
    table.add(make_batch(("a", True)))
    assert collect_sorted_rows(read_batch_table(spark, output, "t")) == [("b",)]
    table.add(make_batch(("c", False)))
    assert collect_sorted_rows(
        spark.read.parquet(*table.read().inputFiles()), "key"
    ) == [("b",), ("c",)]


@pytest.mark.parametrize("scope", ["workspace", "connection"])
def test_role_sync_detects_added_elevated_and_removed_roles(scope, spark, land, output):
    low, high = {"workspace": ("Viewer", "Admin"), "connection": ("User", "Owner")}[
        scope
    ]
    principals = ["added", "raised", "removed", "waiting", "confirmed"]
    files = [
        repo_file(
            f"{scope}s_roles.json", [{"user_uuid": p, "role": low} for p in principals]
        )
    ]

    def sync_roles(**current_roles):
        source = land(
            role_assignments=[
                role("w", p, current_roles[p], scope) for p in current_roles
            ],
            repo_files=files,
            support_files=files,
            catalog_items=[
                item("l", "Lakehouse", "L", shortcuts=[{"connection_id": "w"}])
            ],
            tenant_objects=[tenant_object("w", "connection")],
        )
        plan = getattr(plans, f"{scope}_role_sync")(spark, source, output)
        return [row.action for row in plan.sort("entry_no").collect()]

    assert sync_roles(raised=low, removed=low, other=low) == [
        "add",
        "keep",
        "keep",
        "add",
        "add",
    ]
    assert sync_roles(added=high, raised=high, confirmed=low) == ["update"] * 2 + [
        "add",
        "keep",
        "keep",
    ]
    stored_df = Output(spark, output).read("role_assignments")
    assert collect_sorted_rows(stored_df, "principal_id", "role_name") == [
        (p, low) for p in sorted(principals)
    ]
    # A grant is no longer pending once it appears in the source, so a later removal is detected.
    assert sync_roles(added=high, raised=low) == ["keep"] * 4 + ["add"]


def test_domain_assignment_reflects_new_moved_and_deleted_workspaces(
    spark, land, output
):
    kinds = {"c": "capacity", "k": "capacity", "d": "domain", "e": "domain"}

    def assign_domains(**assignments):
        workspaces = [
            workspace(w, w, capacity_id=c, domain_id=d)
            for w, (c, d) in assignments.items()
        ]
        source = land(
            workspaces=workspaces,
            tenant_objects=map(tenant_object, kinds, kinds.values()),
        )
        return collect_sorted_rows(
            plans.domain_assignment_by_capacity(spark, source, output, {"d": ["c"]})
        )

    assign_domains(
        gone=("c", None), moved=("c", None), same=("c", None), taken=("c", None)
    )
    assert assign_domains(
        moved=("k", None), new=("c", "e"), same=("c", None), taken=("k", "e")
    ) == [
        ("moved", "k", "d", "d", "untouched"),
        ("new", "c", "e", "d", "override"),
        ("same", "c", "d", "d", "keep"),
        ("taken", "k", "e", "e", "untouched"),
    ]
    conflicts = collect_sorted_rows(
        flagged(spark, output, "workspaces_changes"), "workspace_id"
    )
    assert conflicts == [("gone",), ("taken",)]


def test_provisioned_workspace_is_replaced_by_matching_source_workspace(
    spark, land, output
):
    def provision(**suffixes):
        source = land(
            workspaces=[
                workspace(ws_id, f"Shop-{suffixes[ws_id]}") for ws_id in suffixes
            ],
            support_files=[repo_file("branches.json", {n: f"-{n}" for n in "ABCDE"})],
            repo_files=[repo_file("workspaces_roles.json", [{"user_uuid": "p"}])],
        )
        plan = plans.workspace_provisioning(spark, source, output)
        return [row.existing_id for row in plan.sort("workspace_name").collect()]

    assert provision(w="A", deleted="B", renamed="C") == [
        "w",
        "deleted",
        "renamed",
        None,
        None,
    ]
    *existing_ids, pending_id = provision(w="A", renamed="Z", real="D")
    assert existing_ids == ["w", None, None, "real"]

    out = Output(spark, output)
    ids_by_name = dict(
        collect_sorted_rows(out.read("workspaces"), "display_name", "workspace_id")
    )
    assert out.read("workspaces").count() == 6 and ids_by_name["Shop-E"] == pending_id
    grants = collect_sorted_rows(out.read("role_assignments"), "scope_id")
    assert grants == sorted((ids_by_name[f"Shop-{suffix}"],) for suffix in "BCDE")


def external_shortcuts(**targets):
    return [
        {"shortcut_path": p, "target_type": "S3", "target_path": targets[p]}
        for p in targets
    ]


def two_stages():
    return [
        tenant_object("c", "release_chain", stages=[{"workspace_id": w} for w in "wp"])
    ]


def test_stored_shortcuts_reflect_source_inserts_updates_and_deletes(
    spark, land, output
):
    def promote(prod_shortcuts, *extra_items):
        lakehouses = [
            item("dev", "Lakehouse", "L", shortcuts=external_shortcuts(promoted="1")),
            item(
                "dev new", "Lakehouse", "New", shortcuts=external_shortcuts(early="1")
            ),
            item("prd", "Lakehouse", "L", workspace_id="p", shortcuts=prod_shortcuts),
        ]
        source = land(
            tenant_objects=two_stages(), catalog_items=[*lakehouses, *extra_items]
        )
        plans.shortcut_promotion(spark, source, output)
        stored_df = Output(spark, output).read("shortcuts").filter("workspace_id = 'p'")
        return collect_sorted_rows(
            stored_df, "shortcut_path", "lakehouse_id", "target_path"
        )

    assert len(promote(external_shortcuts(changed="1", deleted="1"))) == 4
    landed_lakehouse = item("real", "Lakehouse", "New", workspace_id="p")
    assert promote(external_shortcuts(changed="2", added="1"), landed_lakehouse) == [
        ("added", "prd", "1"),
        ("changed", "prd", "2"),
        ("early", "real", "1"),
        ("promoted", "prd", "1"),
    ]


def stored_items(spark, output):
    rows = read_batch_table(spark, output, "deployed_items").collect()
    items_by_key = {
        (row.workspace_id, row.display_name): (
            row.existing_id,
            row.outcome,
            row.folder_id,
            unpack_definition(row.definition_files or []).get("f"),
        )
        for row in rows
    }
    assert len(items_by_key) == len(rows)
    return items_by_key


def test_deployed_definitions_are_merged_with_new_source_data(spark, land, output):
    def deploy(names, catalog_items, item_definitions):
        files = [
            f
            for name in names
            for f in item_folder(f"src/{name}.Report", name, {"f": "own"})
        ]
        source = land(
            repo_files=files,
            catalog_items=catalog_items,
            item_definitions=item_definitions,
        )
        return plans.deploy_all_items(spark, source, output)

    updated_names = ["deleted", "edited", "moved", "refetched", "renamed"]
    initial_names = [*updated_names, "remote", "remote deleted"]
    history = [definition_fetch(name, {"f": "old"}) for name in initial_names]
    deploy(
        [*updated_names, "landed", "pending"],
        [item(n, "Report", n) for n in initial_names],
        history,
    )

    items = [
        item(n, "Report", n) for n in ("edited", "refetched", "remote", "remote new")
    ]
    items += [
        item("moved", "Report", "moved", folder_id="x"),
        item("renamed", "Report", "other"),
    ]
    items += [item("real", "Report", "landed")]
    history += [
        definition_fetch(name, {"f": "new"}, 1)
        for name in ("edited", "remote", "remote new")
    ]
    history += [definition_fetch("refetched", {"f": "old"}, 1)]
    result = collect_sorted_rows(deploy(["landed", "pending"], items, history))
    assert {name: row for (_, name), row in stored_items(spark, output).items()} == {
        "edited": ("edited", "untouched", None, "new"),
        "landed": ("real", "updated", None, "own"),
        "moved": ("moved", "updated", "x", "own"),
        "other": ("renamed", "untouched", None, "old"),
        "pending": (None, "created", None, "own"),
        "refetched": ("refetched", "updated", None, "own"),
        "remote": ("remote", "untouched", None, "new"),
        "remote new": ("remote new", "untouched", None, "new"),
    }
    settled_df = Output(spark, output).read("settled_deployments")
    assert collect_sorted_rows(
        settled_df, "display_name", "landed_id", "state", "flagged"
    ) == [
        ("deleted", None, "overruled", True),
        ("edited", "edited", "overruled", True),
        ("landed", "real", "landed", False),
        ("other", "renamed", "overruled", True),
    ]
    assert collect_sorted_rows(deploy(["landed", "pending"], items, history)) == result
    assert Output(spark, output).read("settled_deployments").isEmpty()
    assert spark.read.parquet(f"{output}/deployed_items/*/2-2-*").isEmpty()


def test_deployment_is_marked_landed_when_source_files_match_in_any_order(
    spark, land, output
):
    definition = {"f": "own", ".platform": platform("R")}
    files = item_folder("src/R.Report", "R", definition) + item_folder(
        "src/New.Report", "New"
    )
    items = [item("r", "Report", "R")]
    history = [definition_fetch("r", {"f": "old"})]
    source = land(repo_files=files, catalog_items=items, item_definitions=history)
    plans.deploy_all_items(spark, source, output)

    items.append(item("theirs", "Report", "New"))
    history += [
        definition_fetch("r", definition, 1),
        definition_fetch("theirs", {"f": "made by someone else"}),
    ]
    plans.deploy_all_items(
        spark, land(catalog_items=items, item_definitions=history), output
    )
    settled_df = Output(spark, output).read("settled_deployments")
    assert collect_sorted_rows(settled_df, "landed_id", "state") == [
        ("r", "landed"),
        ("theirs", "overruled"),
    ]


def test_incremental_sync_writes_only_changed_items(spark, land, output):
    def make_fetch(item_id, minute):
        content = random.Random(f"{item_id} {item_id == minute}").randbytes(30_000)
        return definition_fetch(str(item_id), {"f": content}, minute)

    def deploy(item_ids, minutes):
        items = [
            item(str(n), "Report", str(n), list_pos=pos)
            for pos, n in enumerate(item_ids)
        ]
        history = itertools.starmap(make_fetch, itertools.product(item_ids, minutes))
        plans.deploy_all_items(
            spark, land(catalog_items=items, item_definitions=history), output
        )
        return folder_size_bytes(f"{output}/deployed_items")

    initial_size = deploy(range(200), [-1])
    assert (
        30_000 < deploy(range(1, 200), [-1, 7]) - initial_size < 2 * initial_size / 200
    )


def test_promoted_item_is_not_duplicated_after_appearing_in_source(spark, land, output):
    def promote(*prod_items):
        items = [
            item("dev", "CopyJob", "J"),
            *(row | {"workspace_id": "p"} for row in prod_items),
        ]
        minute = len(items)
        fetches = [
            definition_fetch("dev", {"f": "new"}),
            definition_fetch("edited", {"f": str(minute)}, minute),
        ]
        source = land(
            tenant_objects=two_stages(), catalog_items=items, item_definitions=fetches
        )
        return collect_sorted_rows(
            plans.stage_promotion(spark, source, output), "action"
        )

    edited_item = item("edited", "Report", "Edited")
    assert promote(edited_item, item("deleted", "Report", "Deleted")) == [("create",)]
    landed_items = item("real", "CopyJob", "J"), item("new", "Report", "N")
    assert promote(edited_item, *landed_items) == [("update",)]
    assert stored_items(spark, output) == {
        ("p", "Edited"): ("edited", "untouched", None, "4"),
        ("p", "J"): ("real", "updated", None, "new"),
        ("p", "N"): ("new", "untouched", None, None),
        ("w", "J"): ("dev", "untouched", None, "new"),
    }
