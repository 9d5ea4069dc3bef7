"""Test the stored output and idempotency of deployments, releases and promotions."""

import json
import random

from estatebook import Output, plans
from tests.support import (
    Landing,
    read_batch_table,
    folder_size_bytes,
    definition_fetch,
    flagged,
    folder,
    item,
    item_folder,
    parameter,
    platform,
    repo_file,
    collect_sorted_rows,
    unpack_definition,
    workspace,
)


def test_deployment_is_idempotent(spark, landing, output):
    landing.add(
        "catalog_items", [item("7", "Report", "A"), item("8", "Report", "Remote only")]
    )
    landing.add(
        "item_definitions",
        [definition_fetch("7", {"old": "x"}), definition_fetch("8", {"kept": "y"})],
    )
    landing.add("repo_files", item_folder("apps/A.Report", "A", {"new": "z"}))
    landing.add("repo_files", item_folder("apps/x/y/B.Notebook", "B"))
    landing.add("repo_files", item_folder("apps/z/Copy.Notebook", "B", {"later": ""}))
    landing.add(
        "repo_files",
        item_folder("apps/C.Report", None) + item_folder("src/D.Report", "D"),
    )

    first_run = collect_sorted_rows(
        plans.deploy_all_items(spark, landing.root, output, start_path="apps")
    )
    assert (
        collect_sorted_rows(
            plans.deploy_all_items(spark, landing.root, output, start_path="apps")
        )
        == first_run
    )

    deployed_rows = read_batch_table(spark, output, "deployed_items").collect()
    summary = {
        row.display_name: (
            row.outcome,
            row.target_folder,
            *unpack_definition(row.definition_files),
        )
        for row in deployed_rows
    }
    assert summary == {
        "A": ("updated", None, ".platform", "new"),
        "B": ("created", "x/y", ".platform", "later"),
        "Remote only": ("untouched", None, "kept"),
    }
    skipped_df = flagged(spark, output, "deployed_folders")
    assert collect_sorted_rows(skipped_df, "item_path", "problem") == [
        ("apps/C.Report", "no_name_in_platform_file")
    ]


def test_deployment_writes_only_changed_items_in_selected_workspaces(
    spark, tmp_path, output
):
    def deploy(changed_ids, **options):
        landing = Landing(tmp_path / str(len(changed_ids)))
        files = []
        for i in range(200):
            content = random.Random(f"{i} {i in changed_ids}").randbytes(30_000)
            item_files = item_folder(
                f"src/{i}.Report", str(i), {"report.json": content}
            )
            files += [file | {"workspace_id": "ab"[i % 2]} for file in item_files]
        for table in ("repo_files", "catalog_items", "item_definitions"):
            landing.add(table, files if table == "repo_files" else [])
        plans.deploy_all_items(spark, landing.root, output, **options)
        digests = collect_sorted_rows(
            read_batch_table(spark, output, "deployed_items"), "display_name", "digest"
        )
        return set(digests), folder_size_bytes(f"{output}/deployed_items")

    (before, size), (after, new_size) = deploy([]), deploy([6, 7], workspaces=["a"])
    assert [name for name, _ in after - before] == ["6"] and len(after) == 200
    assert new_size - size < 2 * size / 200


def test_missing_folders_are_matched_by_path_and_written_parents_first(
    spark, landing, output
):
    landing.add("folders", [folder("1", "a"), folder("2", "x", "1")])
    for path in ("a/x/A.Report", "b/x/y/B.Notebook", "c/C.Report", "d/E.Environment"):
        landing.add("repo_files", item_folder(f"src/{path}", "Any"))
    plans.deploy_folders(spark, landing.root, output)
    stored_rows = Output(spark, output).read("folders_to_create").collect()
    assert [row.folder_path for row in stored_rows] == ["b", "c", "b/x", "b/x/y"]


def test_release_contains_rendered_definitions_and_hold_reasons(spark, landing, output):
    def make_notebook(name):
        return item_folder(
            f"src/{name}.Notebook",
            name,
            {"notebook-content.py": f'n = "#{{{name}_n}}#"'},
        )

    def make_report(name, model):
        binding = {
            "datasetReference": {"byPath": {"path": f"../{model}.SemanticModel"}}
        }
        return item_folder(f"src/{name}.Report", name, {"definition.pbir": binding})

    landing.add("workspaces", [workspace("w", "Shop")])
    landing.add("catalog_items", [item("m", "SemanticModel", "M")])
    landing.add(
        "repo_files",
        make_notebook("A")
        + make_notebook("B")
        + make_report("C", "M")
        + make_report("D", "Gone"),
    )
    landing.add(
        "parameter_values", [parameter("src/A.Notebook", 0, "n", "5", "numeric")]
    )
    plans.release_build(spark, landing.root, output)

    a, b, c, d = Output(spark, output).read("release").sort("step_no").collect()
    assert unpack_definition(a.definition)["notebook-content.py"] == "n = 5"
    assert (
        "myorg/Shop;initial catalog=M;"
        in unpack_definition(c.definition)["definition.pbir"]
    )
    assert (b.flagged, b.hold_reason, b.definition) == (True, "open_placeholders", None)
    assert (d.flagged, d.hold_reason, d.definition) == (
        True,
        "report_not_rebound",
        None,
    )


def test_environment_library_update_preserves_other_files(spark, landing, output):
    path = "src/E.Environment"
    library_file = "Libraries/PublicLibraries/environment.yaml"
    landing.add(
        "repo_files", item_folder(path, "E", {library_file: "old", "Setting/a": "kept"})
    )
    landing.add("parameter_values", [parameter(path, 0, "kit", "1.0", "library")])
    plans.environment_library_update(spark, landing.root, output)

    (stored_row,) = Output(spark, output).read("repacked_environments").collect()
    assert unpack_definition(stored_row.definition) == {
        ".platform": json.dumps(platform("E")),
        library_file: "dependencies:\n  - pip:\n      - kit==1.0",
        "Setting/a": "kept",
    }


def test_role_sync_persists_assignments_and_is_idempotent(spark, landing, output):
    base_assignment = {
        "scope_id": "w",
        "scope_kind": "workspace",
        "role_name": "Viewer",
        "principal": {},
    }
    desired_roles = [
        {"user_uuid": "new", "user_type": "Group"},
        {"user_uuid": "old", "role": "Member"},
        {},
    ]
    landing.add(
        "role_assignments",
        [base_assignment | {"principal_id": name} for name in ("old", "other")],
    )
    landing.add("repo_files", [repo_file("workspaces_roles.json", desired_roles)])
    landing.add("repo_files", [repo_file("workspaces_roles.json", "[{", "broken")])

    def run_sync():
        return [
            row[1]
            for row in collect_sorted_rows(
                plans.workspace_role_sync(spark, landing.root, output),
                "entry_no",
                "action",
            )
        ]

    assert run_sync() == ["add", "update", "invalid"]
    assert run_sync() == ["keep", "keep", "invalid"]
    assignments_df = Output(spark, output).read("role_assignments")
    assert collect_sorted_rows(
        assignments_df, "principal_id", "role_name", "principal.kind"
    ) == [
        ("new", "Admin", "Group"),
        ("old", "Member", None),
        ("other", "Viewer", None),
    ]
    quarantined = collect_sorted_rows(
        flagged(spark, output, "role_plan"), "workspace_id", "problem"
    )
    assert quarantined == [("broken", "malformed_file"), ("w", None)]
