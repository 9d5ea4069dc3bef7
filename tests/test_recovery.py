"""Tests for deployment rollback and restoring deleted items. Malformed fetches are synthetic."""

import base64

from estatebook import Output, plans
from estatebook.specification import build_sql
from tests.support import (
    assert_same_rows,
    at,
    read_batch_table,
    api_call,
    definition_fetch,
    flagged,
    folder,
    item,
    item_folder,
    definition_part,
    collect_sorted_rows,
    uid,
    unpack_definition,
)

TRUNCATED_PART = {"file_path": "cut", "payload": "Q"}


def deployment(number, minute, status, **moved):
    steps = [
        {
            "target_item_id": item_id,
            "diff_state": diff_state,
            "step_status": "Succeeded",
        }
        for item_id, diff_state in moved.items()
    ]
    operation = {
        "operation_id": number,
        "operation_status": status,
        "steps": steps or None,
    }
    return operation | {
        "chain_id": "c",
        "start_time": minute and at(minute),
        "seen_at": at(99),
    }


def test_rolls_back_failed_deployment_unless_superseded(spark, landing, output):
    updates = dict.fromkeys(["changed", "unsaved", "again"], "Different")
    operations = [
        deployment(1, 10, "Failed", made="New", same="NoDifference", **updates),
        deployment(3, 10, "Running", again="Different"),
        deployment(2, 20, "Undefined", again="Different"),
        deployment(4, None, "Failed", changed="Different"),
        deployment(5, 30, "Failed"),
    ]
    landing.add("release_operations", operations * 2)
    backup = [
        definition_part("f", "replaced"),
        definition_part("f", "good"),
        definition_part("g", "!"),
    ]
    history = [
        definition_fetch("changed", {"f": "older"}),
        definition_fetch("changed", backup, 1),
        definition_fetch("again", backup),
    ]
    history += [
        definition_fetch("changed", [*backup, TRUNCATED_PART], 2),
        definition_fetch("changed", [], 3),
    ]
    history += [
        definition_fetch(item_id, {"f": "too late"}, 10)
        for item_id in ("changed", "unsaved")
    ]
    landing.add("item_definitions", history)

    for _ in range(2):
        assert collect_sorted_rows(
            plans.release_rollback(spark, landing.root, output)
        ) == [
            (1, "again", 3, "superseded", None, None, None),
            (1, "changed", None, "revert", at(1), 2, 5),
            (1, "made", None, "delete", None, None, None),
            (1, "unsaved", None, "no_backup", None, None, None),
            (2, "again", None, "revert", at(0), 2, 5),
        ]
    out = Output(spark, output)
    assert collect_sorted_rows(out.read("items_to_delete")) == [(1, "made")]
    reverted = [
        unpack_definition(row.definition)
        for row in out.read("reverted_definitions").collect()
    ]
    assert reverted == [{"f": "good", "g": "!"}] * 2
    assert collect_sorted_rows(flagged(spark, output, "rollback"), "item_id") == [
        ("unsaved",)
    ]
    skipped_deployments = collect_sorted_rows(
        flagged(spark, output, "deployments_not_undone"), "operation_id", "problem"
    )
    assert skipped_deployments == [(4, "no_start_time"), (5, "no_steps")]

    selected_df = plans.release_rollback(spark, landing.root, operations=[2, 3])
    assert collect_sorted_rows(selected_df, "operation_id", "action") == [(2, "revert")]


def test_restore_is_idempotent_and_remaps_ids_in_dependents(spark, landing, output):
    model_id = uid("model")
    report_id = uid("report")
    no_backup_id = uid("lost")
    image_bytes = b"\xff" + model_id.encode()
    catalog_items = [
        item(model_id, "SemanticModel", "M", folder_id="gold", list_pos=1),
        item("twin", "SemanticModel", "M", list_pos=2),
        item(no_backup_id, "SemanticModel", "M"),
        item(report_id, "Report", "R"),
        item("replaced", "Notebook", "User"),
        item("nameless", "Report", None),
        item("endpoint", "SQLEndpoint", "E"),
    ]
    remaining_items = [
        {"id": name, "type": "Notebook", "displayName": name}
        for name in ("User", "Edited")
    ]
    landing.add("catalog_items", [*catalog_items, item("Edited", "Notebook", "Edited")])
    landing.add("folders", [folder("gold", "Gold")])
    landing.add(
        "api_responses", [api_call("items", "r", 0, {"value": remaining_items})]
    )
    text = f"{model_id.upper()}\r\n{no_backup_id} é {model_id}"
    history = [
        definition_fetch(model_id, {"f": "saved"}),
        definition_fetch(model_id, [TRUNCATED_PART], 1),
        definition_fetch("twin", {"f": ""}),
    ]
    history += [
        definition_fetch(report_id, {"f": f"{model_id} {report_id}"}),
        definition_fetch("Edited", {"f": model_id}),
    ]
    history += [
        definition_fetch(
            "User",
            [
                definition_part("f", text),
                definition_part("logo", image_bytes),
                TRUNCATED_PART,
            ],
        )
    ]
    landing.add("item_definitions", history)
    landing.add(
        "repo_files",
        item_folder("src/E.Notebook", "Edited", {"f": f"edited {model_id}"}),
    )
    plans.deploy_all_items(spark, landing.root, output)

    plan_df = plans.restore_deleted_items(spark, landing.root, output)
    assert set(
        collect_sorted_rows(
            plan_df, "item_id", "folder_path", "total_bytes", "action", "dependents"
        )
    ) == {
        (model_id, "Gold", 5, "restore", 2),
        ("twin", None, 0, "duplicate", 0),
        (no_backup_id, None, None, "no_backup", 1),
        (report_id, None, 73, "restore", 0),
        ("replaced", None, None, "name_taken", 0),
        ("nameless", None, None, "unnamed", 0),
    }
    assert collect_sorted_rows(Output(spark, output).read("broken_dependents")) == [
        (no_backup_id, "User", "no_backup")
    ]

    new_ids = dict(collect_sorted_rows(plan_df, "item_id", "new_item_id"))
    items_by_id = {
        row.item_id: row
        for row in read_batch_table(spark, output, "deployed_items").collect()
    }
    assert items_by_id.keys() == {
        new_ids[model_id],
        new_ids[report_id],
        "User",
        "Edited",
    }
    assert (
        items_by_id[new_ids[model_id]].folder_id,
        items_by_id[new_ids[model_id]].outcome,
    ) == ("gold", "created")
    assert unpack_definition(items_by_id[new_ids[model_id]].definition_files) == {
        "f": "saved"
    }
    assert unpack_definition(items_by_id[new_ids[report_id]].definition_files) == {
        "f": f"{new_ids[model_id]} {new_ids[report_id]}"
    }
    assert (
        unpack_definition(items_by_id["Edited"].definition_files)["f"]
        == f"edited {new_ids[model_id]}"
    )
    rewritten, logo, truncated = (
        file.payload for file in items_by_id["User"].definition_files
    )
    assert (
        base64.b64decode(rewritten).decode()
        == f"{new_ids[model_id]}\r\n{no_backup_id} é {new_ids[model_id]}"
    )
    assert (base64.b64decode(logo), truncated) == (image_bytes, "Q")

    assert collect_sorted_rows(
        plans.restore_deleted_items(spark, landing.root, output)
    ) == collect_sorted_rows(plan_df)
    assert spark.read.parquet(f"{output}/deployed_items/*/2-2-*").isEmpty()
    # Deploying from a catalog snapshot that predates the deletions must not revert them.
    deployed_df = plans.deploy_all_items(spark, landing.root, output).filter(
        "display_name = 'R'"
    )
    assert collect_sorted_rows(deployed_df, "item_id") == [(new_ids[report_id],)]


def test_restores_only_selected_items(spark, landing):
    landing.add("catalog_items", [item(name, "Report", name.upper()) for name in "abc"])
    landing.add(
        "item_definitions", [definition_fetch(name, {"f": name}) for name in "abc"]
    )
    landing.add("api_responses", [api_call("items", "r", 0, {"value": []})])
    plan_df = plans.restore_deleted_items(spark, landing.root, items=["a", "C.Report"])
    assert collect_sorted_rows(plan_df, "item_id", "action") == [
        ("a", "restore"),
        ("c", "restore"),
    ]


def test_restore_plan_matches_reference_sql(spark, source, duck, output):
    plan_df = plans.restore_deleted_items(spark, source, output)
    expected = duck.sql(build_sql("restorable_items")).fetchall()
    assert_same_rows(plan_df.drop("new_item_id").collect(), expected)
    created_df = read_batch_table(spark, output, "deployed_items").filter(
        "outcome = 'created'"
    )
    restored = collect_sorted_rows(
        plan_df.filter("action = 'restore'"), "new_item_id", "item_id", "file_count"
    )
    assert (
        restored
        and collect_sorted_rows(created_df, "item_id", "replaces_id", "file_count")
        == restored
    )
