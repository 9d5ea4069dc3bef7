"""Tests for records that jobs flag for manual review. Malformed files are synthetic."""

import json

from estatebook import Estate, Output, catalog, definitions, exports, lineage, templates
from estatebook.templates.family import overlay_rewrites
from estatebook.templates.replacing import Rule
from tests.support import (
    at,
    definition_fetch,
    flagged,
    folder,
    item,
    read_json_lines,
    parameter,
    definition_part,
    repo_file,
    role,
    collect_sorted_rows,
    workspace,
)

MODEL_PATH = "src/M.SemanticModel"
EXPRESSIONS_PATH = f"{MODEL_PATH}/definition/expressions.tmdl"


def test_cyclic_folders_are_flagged_and_not_exported(spark, landing, output):
    cyclic_folders = [folder("p", "P", "q"), folder("q", "Q", "p")]
    landing.add(
        "folders", [*cyclic_folders, folder("o", "O", "gone"), folder("up", "..")]
    )

    catalog.folder_paths(spark, landing.root, output)
    assert collect_sorted_rows(flagged(spark, output, "folder_paths"), "folder_id") == [
        ("p",),
        ("q",),
    ]

    tree_df = exports.export_folder_tree(spark, landing.root, output)
    assert collect_sorted_rows(tree_df) == [("w", "O", "O/README.md", "# O", 1)]
    assert collect_sorted_rows(
        flagged(spark, output, "exported_folders"), "folder_id", "problem"
    ) == [
        ("p", "loop"),
        ("q", "loop"),
        ("up", "unsafe_name"),
    ]


def test_export_tolerates_rejected_files_and_missing_definitions(
    spark, landing, output
):
    files = [
        definition_part("../x", ""),
        {"file_path": "cut", "payload": "Q"},
        definition_part("a", "1"),
        definition_part("a", "22"),
    ]
    landing.add("catalog_items", [item("a", "Report", "A"), item("b", "Report", "B")])
    landing.add("item_definitions", [definition_fetch("a", files)])

    exported_df = exports.export_all_items(spark, landing.root, output)
    assert collect_sorted_rows(exported_df, "file_path", "size_bytes") == [
        ("A.Report/a", 2)
    ]
    assert collect_sorted_rows(
        flagged(spark, output, "exported_items"), "item_id", "problem"
    ) == [
        ("a", "bad_payload"),
        ("a", "unsafe_path"),
        ("b", "no_definition"),
    ]

    definitions.unpack_definition_files(spark, landing.root, output)
    files_df = Output(spark, output).read("definition_files")
    assert collect_sorted_rows(
        files_df, "file_no", "verdict", "flagged", "file_bytes"
    ) == [
        (0, "unsafe_path", True, None),
        (1, "bad_payload", True, None),
        (2, "overwritten", False, None),
        (3, "written", False, b"22"),
    ]


def test_duplicate_requests_export_item_once(spark, landing, output):
    base_request = {"asked_at": at(0), "kind": "item", "scope_text": "Shop"}
    names = ["A.Report", "A.Report", "Gone.Report"]
    references = [
        base_request | {"reference_id": i, "reference_text": name}
        for i, name in enumerate(names)
    ]
    landing.add("name_references", references)
    landing.add("workspaces", [workspace("w", "Shop")])
    landing.add(
        "catalog_items",
        [item("a", "Report", "A"), item("b", "Report", "Not asked for")],
    )
    landing.add(
        "item_definitions",
        [definition_fetch("a", {"f": "x"}), definition_fetch("b", {"f": "y"})],
    )

    result_df = exports.export_requested_items(spark, landing.root, output)
    assert collect_sorted_rows(result_df, "outcome") == [
        ("exported",),
        ("exported",),
        ("unresolved",),
    ]
    files_df = Output(spark, output).read("requested_items")
    assert collect_sorted_rows(files_df, "file_path", "file_bytes") == [
        ("A.Report/f", b"x")
    ]


def test_lakehouse_files_are_valid_json(spark, landing, output):
    shortcut = {
        "target_type": "OneLake",
        "target_workspace_id": "w",
        "target_item_id": "b",
    }
    lakehouse = item("a", "Lakehouse", "A", shortcuts=[shortcut, None])
    landing.add("catalog_items", [lakehouse, item("b", "Lakehouse", "B")])
    exports.export_lakehouses(spark, landing.root, output)

    exported_rows = Output(spark, output).read("exported_lakehouses").collect()
    files = {row.file_path: json.loads(row.file_bytes) for row in exported_rows}
    first, second = files["A.Lakehouse/shortcuts.metadata.json"]
    assert (first["artifact_type"], set(first["target_workspace_id"])) == (
        "Lakehouse",
        set("0-"),
    )
    assert (second["shortcut_no"], second["target_kind"]) == (1, None)
    assert files["B.Lakehouse/shortcuts.metadata.json"] is None
    assert files["B.Lakehouse/metadata.json"] == {}
    assert files["B.Lakehouse/.platform"]["metadata"]["description"] is None


def test_writes_one_document_per_workspace_and_reports_orphaned_roles(
    spark, landing, output
):
    role = {
        "scope_kind": "workspace",
        "role_name": "Admin",
        "principal": {"kind": "Group"},
    }
    grants = [("w", "p"), ("w", "q"), ("gone", "r")]
    landing.add("workspaces", [workspace("w", "Shop"), workspace("empty", "Mill")])
    landing.add(
        "role_assignments",
        [role | {"scope_id": s, "principal_id": p} for s, p in grants],
    )
    catalog.workspace_config(spark, landing.root, output)

    out = Output(spark, output)
    documents_df = spark.read.json(out.current_version("workspace_config"))
    assert collect_sorted_rows(documents_df, "workspace_name", "roles.user_uuid") == [
        ("Mill", ()),
        ("Shop", ("p", "q")),
    ]
    assert collect_sorted_rows(
        out.read("roles_of_unknown_workspaces"), "user_uuid"
    ) == [("r",)]


def test_writes_large_role_list_to_single_document(spark, landing, output):
    landing.add("workspaces", [workspace("w", "Shop")])
    landing.add(
        "role_assignments", [role("w", f"{n:05}", "Viewer") for n in range(60_000)]
    )
    assert catalog.workspace_config(spark, landing.root, output).count() == 60_000
    (document,) = read_json_lines(output, "workspace_config")
    assert [int(grant["user_uuid"]) for grant in document.pop("roles")] == list(
        range(60_000)
    )
    assert list(document.values()) == ["w", "Shop", "", "", ""]


def test_reports_undecodable_templates_and_unmatched_settings(spark, landing, output):
    non_utf8_file = repo_file(
        "src/B.SemanticModel/definition/expressions.tmdl", b"\xff"
    )
    landing.add(
        "repo_files", [repo_file(EXPRESSIONS_PATH, "S = '#{S}#'"), non_utf8_file]
    )
    settings = [
        (MODEL_PATH, 0, "S"),
        (MODEL_PATH, 1, "Unused"),
        ("src/Gone.SemanticModel", 0, "Lost"),
    ]
    landing.add("parameter_values", [parameter(*setting, "$1") for setting in settings])

    rendered_df = templates.model_from_placeholders(spark, landing.root, output)
    checkout_df = overlay_rewrites(Estate(spark, landing.root).repo_files, rendered_df)
    assert set(collect_sorted_rows(checkout_df, "file_bytes")) == {
        (b"S = '$1'",),
        (b"\xff",),
    }
    assert collect_sorted_rows(
        flagged(spark, output, "rendered_models"), "problem"
    ) == [("not_utf8",)]
    unmatched_df = Output(spark, output).read("unmatched_settings")
    assert collect_sorted_rows(unmatched_df, "parameter_name") == [
        ("Lost",),
        ("Unused",),
    ]


def test_applies_many_settings_to_single_file_in_order(spark, landing):
    path = "src/P.DataPipeline"
    text = "#{7_source_database}# #{19999_source_database}#"
    landing.add("repo_files", [repo_file(f"{path}/pipeline-content.json", text)])
    settings = (
        parameter(path, n, f"{n % 20_000}_source_database", str(n))
        for n in range(100_000)
    )
    landing.add("parameter_values", settings)
    rendered_df = templates.copy_activity_from_placeholders(spark, landing.root)
    assert collect_sorted_rows(rendered_df, "replaced", "new_text") == [
        (2, "80007 99999")
    ]


def test_flags_unparsable_definitions(spark, landing, output):
    landing.add(
        "catalog_items",
        [item("p", "DataPipeline", "P"), item("q", "DataPipeline", "Q")],
    )
    texts = {"p": "<<<<<<< ours", "q": "{}"}
    landing.add(
        "item_definitions",
        [definition_fetch(i, {"pipeline-content.json": t}) for i, t in texts.items()],
    )

    assert lineage.item_dependencies(spark, landing.root, output).isEmpty()
    assert templates.capture_release_settings(spark, landing.root, output).isEmpty()
    for table in ("item_dependencies", "release_settings"):
        assert collect_sorted_rows(
            flagged(spark, output, table), "item_id", "problem"
        ) == [("p", "unparsable")]


def test_custom_rules_apply_in_order_and_leave_other_files_unchanged(
    spark, landing, output
):
    files = {"f.txt": b"aXa", "f.md": b"aXa", "g.txt": b"\xff"}
    landing.add(
        "repo_files", [repo_file(path, content) for path, content in files.items()]
    )
    rules = [
        Rule(r"\.txt$", "a", "b"),
        Rule(r"\.txt$", "(?P<it>b)(X?)", r"$\g<it>\g<2>0\\\1\n"),
    ]

    result_df = templates.find_and_replace(spark, landing.root, output, rules=rules)
    assert collect_sorted_rows(result_df) == [("w", "f.txt", 2, 2, "$bX0\\b\n$b0\\b\n")]
    unchanged_df = (
        Output(spark, output).read("rewritten_checkout").filter("NOT changed")
    )
    assert collect_sorted_rows(unchanged_df, "file_path", "file_bytes") == [
        ("f.md", b"aXa"),
        ("g.txt", b"\xff"),
    ]
