"""Tests for stage promotion: promoted item definitions and remapping of cross-stage references."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws, expr, lower

from estatebook import Output, plans
from estatebook.plans.promoted_files import replace_links
from estatebook.specification import build_sql
from tests.support import (
    Landing,
    assert_same_rows,
    read_batch_table,
    definition_fetch,
    flagged,
    folder,
    item,
    parameter,
    definition_part,
    collect_sorted_rows,
    tenant_object,
    uid,
    unpack_definition,
    workspace,
)

DEV = uid("dev")
PRD = uid("prd")
SHARED = uid("shared store")


def notebook_text(tries, server):
    cell = f"max_tries = 30\ntries = {tries}\nserver = '{server}'"
    return f"# PARAMETERS CELL ***\n{cell}\n# CELL\ntries = 3"


def model_text(host, database):
    return f'expression Source = Sql.Database("{host}", "{database}")'


def dataflow_text(*warehouse_ids):
    template = (
        'shared Q{}_DataDestination = let\n  a = [warehouseId = "{}"]\nin\n  a;\n'
    )
    return "".join(
        template.format(i, warehouse_id) for i, warehouse_id in enumerate(warehouse_ids)
    )


def copy_pipeline_text(workspace_id, item_id, nested=True):
    ids = {
        "properties": {
            "typeProperties": {"workspaceId": workspace_id, "artifactId": item_id}
        }
    }
    step = {
        "name": "S",
        "typeProperties": {"sink": {"datasetSettings": {"linkedService": ids}}},
    }
    activity = (
        {"name": "A", "typeProperties": {"activities": [step]}} if nested else step
    )
    return json.dumps({"properties": {"activities": [activity]}}, indent=1)


def report_text(model_id, workspace_name="Shop-DEV"):
    connection = f"Data Source=bi://x/{workspace_name};initial catalog=M;semanticmodelid={model_id}"
    return json.dumps(
        {"datasetReference": {"byConnection": {"connectionString": connection}}}
    )


def shortcut(path, workspace_id, item_id):
    target = {
        "target_workspace_id": workspace_id,
        "target_item_id": item_id,
        "target_path": "Tables/t",
    }
    return {"shortcut_path": path, "target_type": "OneLake"} | target


STORE = uid("dev.example")
PRD_STORE = uid("prd.example")
MODEL = "definition/expressions.tmdl"
REPORT = "definition.pbir"

# Items in the development stage, mapped to their definition files.
DEV_ITEMS = {
    "N.Notebook": {"notebook-content.py": notebook_text(3, "dev")},
    "M.SemanticModel": {MODEL: model_text("dev.example", STORE.upper())},
    "F.Dataflow": {"mashup.pq": dataflow_text(SHARED, STORE)},
    "P.DataPipeline": {"pipeline-content.json": copy_pipeline_text(DEV, STORE)},
    "R.Report": {REPORT: report_text(uid("M")), "report.json": f'["{uid("R")}"]'},
    "Outside.Report": {REPORT: report_text(SHARED, "Shared")},
    "Stuck.Report": {REPORT: report_text(uid("Unfetched"))},
    "Unfetched.SemanticModel": None,
    "On twin.Report": {REPORT: report_text(uid("twin"))},
    "On unnamed.Report": {REPORT: report_text(uid("unnamed"))},
    "By path.Report": {
        REPORT: {"datasetReference": {"byPath": {"path": "../M.SemanticModel"}}}
    },
    "Capitals.Dataflow": {"mashup.pq": dataflow_text(STORE.upper())},
    "Flat.DataPipeline": {
        "pipeline-content.json": copy_pipeline_text(DEV, STORE, nested=False)
    },
    "Two.SemanticModel": {
        MODEL: model_text("dev.example", STORE) + model_text("x.example", "y")
    },
    "Early.SemanticModel": {MODEL: model_text("new.dev.example", uid("New"))},
    "On early.Report": {REPORT: report_text(uid("Early"))},
}


@pytest.fixture(scope="module")
def two_stages(spark, tmp_path_factory):
    """Create a development stage with every item type and a production stage with a subset."""
    landing = Landing(tmp_path_factory.mktemp("stages"))
    stages = [{"workspace_id": DEV, "display_name": "Develop"}, {"workspace_id": PRD}]
    landing.add(
        "tenant_objects", [tenant_object("c", "release_chain", "Shop", stages=stages)]
    )
    landing.add("workspaces", [workspace(DEV, "Shop-DEV"), workspace(PRD, "Shop-PRD")])
    landing.add("folders", [folder("gold", "Gold", workspace_id=DEV)])
    landing.add("folders", [folder("deep", "Deep", "gold", workspace_id=DEV)])
    landing.add("folders", [folder("prd gold", "Gold", workspace_id=PRD)])
    settings = [
        parameter("src/N.Notebook", 0, "tries", "9", "numeric", PRD),
        parameter(
            "src/Gold/Deep/M.SemanticModel", 0, "ServerEndpoint", "dev.example", "", PRD
        ),
    ]
    landing.add("parameter_values", settings)

    def make_warehouse(item_id, name, address):
        return item(
            item_id, "Warehouse", name, item_properties={"connection_string": address}
        )

    shortcuts = [
        shortcut("own", DEV, STORE),
        shortcut("taken", DEV, STORE),
        shortcut("x", DEV, "gone"),
    ]
    dev_items = [
        make_warehouse(STORE, "W", "dev.example"),
        make_warehouse(uid("New"), "New", "new.dev.example"),
        item(uid("L"), "Lakehouse", "L", shortcuts=[*shortcuts, shortcuts[0], None]),
        item(
            uid("Lake"),
            "Lakehouse",
            "Lake",
            shortcuts=[shortcut("new", DEV, uid("New"))],
        ),
        item(uid("twin"), "SemanticModel", "M", list_pos=1),
        item(uid("unnamed"), "SemanticModel", None),
    ]
    prd_items = [
        make_warehouse(PRD_STORE, "W", "prd.example"),
        item(
            "prd lake", "Lakehouse", "L", shortcuts=[shortcut("taken", PRD, "prd lake")]
        ),
        item("prd notebook", "Notebook", "N"),
    ]
    fetches = [
        definition_fetch(
            "prd notebook", {"notebook-content.py": notebook_text(1, "prd") + " # old"}
        )
    ]
    for folder_name, files in DEV_ITEMS.items():
        name, item_type = folder_name.split(".")
        dev_items.append(item(uid(name), item_type, name, folder_id="deep"))
        fetches.append(definition_fetch(uid(name), files))
    for workspace_id, items in ((DEV, dev_items), (PRD, prd_items)):
        landing.add(
            "catalog_items", [row | {"workspace_id": workspace_id} for row in items]
        )
    landing.add("item_definitions", fetches)
    return landing.root


@pytest.fixture(scope="module")
def promoted(spark, two_stages, tmp_path_factory):
    """Run the promotion twice to check idempotency and return the output path."""
    output = str(tmp_path_factory.mktemp("promoted"))
    first_run = collect_sorted_rows(plans.stage_promotion(spark, two_stages, output))
    assert (
        collect_sorted_rows(plans.stage_promotion(spark, two_stages, output))
        == first_run
    )
    return output


@pytest.fixture(scope="module")
def produced(spark, promoted):
    prd_df = read_batch_table(spark, promoted, "deployed_items").filter(
        col("workspace_id") == PRD
    )
    items_by_name = {row.display_name: row for row in prd_df.collect()}
    assert len(items_by_name) == prd_df.count()
    return items_by_name


def definition_texts(item_row):
    return list(unpack_definition(item_row.definition_files).values())


def test_promoted_items_use_target_values_and_ids(spark, promoted, produced):
    assert definition_texts(produced["N"]) == [notebook_text(9, "prd")]
    assert definition_texts(produced["M"]) == [model_text("prd.example", PRD_STORE)]
    assert definition_texts(produced["F"]) == [dataflow_text(SHARED, PRD_STORE)]
    assert definition_texts(produced["P"]) == [copy_pipeline_text(PRD, PRD_STORE)]
    assert definition_texts(produced["Outside"]) == [report_text(SHARED, "Shared")]
    expected_binding = report_text(produced["M"].item_id, "Shop-PRD")
    assert definition_texts(produced["R"]) == [
        expected_binding,
        f'["{produced["R"].item_id}"]',
    ]

    plan_df = (
        Output(spark, promoted).read("promotions").filter("length(display_name) = 1")
    )
    metric_columns = "wave", "settings_applied", "links_moved", "values_kept"
    assert collect_sorted_rows(plan_df, "display_name", "action", *metric_columns) == [
        ("F", "create", 0, 0, 1, 0),
        ("L", "keep", 0, 0, 0, 0),
        ("M", "create", 0, 0, 2, 0),
        ("N", "update", 0, 1, 0, 1),
        ("P", "create", 0, 0, 2, 0),
        ("R", "create", 1, 0, 3, 0),
        ("W", "keep", 0, 0, 0, 0),
    ]


def test_remaps_references_in_any_location_or_format(produced):
    assert definition_texts(produced["On twin"]) == [
        report_text(produced["M"].item_id, "Shop-PRD")
    ]
    assert definition_texts(produced["Capitals"]) == [dataflow_text(PRD_STORE)]
    assert definition_texts(produced["Flat"]) == [
        copy_pipeline_text(PRD, PRD_STORE, nested=False)
    ]
    expected_model = model_text("prd.example", PRD_STORE) + model_text("x.example", "y")
    assert definition_texts(produced["Two"]) == [expected_model]
    (binding,) = definition_texts(produced["By path"])
    assert "/Shop-PRD;" in binding and produced["M"].item_id in binding


def test_replaces_all_links_in_single_pass(spark):
    links = [
        ("id", DEV, PRD),
        ("id", PRD, DEV),
        ("address", "dev.example.org", "$1\\"),
        ("address", "dev.example", "dev.example.org"),
        ("name", "/A (1)|\\E;", "/B;"),
    ]
    text = f"{DEV.upper()}{PRD} {SHARED} dev.example.org dev.example devXexample é/A (1)|\\E;"
    expected_text = f"{PRD}{DEV} {SHARED} $1\\ dev.example.org devXexample é/B;"
    cases = [
        (text, links, expected_text),
        (text, None, text),
        ("", links, ""),
        (None, links, None),
    ]
    link_schema = "struct<form string, source_text string, target_text string>"
    df = spark.createDataFrame(
        cases, f"text string, links array<{link_schema}>, expected string"
    )
    for actual, expected in collect_sorted_rows(
        df, replace_links(col("text"), col("links")), "expected"
    ):
        assert actual == expected


def test_files_without_links_pass_through_undecoded(spark, landing, output):
    # The last base64 digit is non-canonical, so a decode/encode round trip would change it.
    unlinked_file = {"file_path": "plain", "payload": "QR=="}
    stages = [{"workspace_id": DEV}, {"workspace_id": PRD}]
    landing.add("tenant_objects", [tenant_object("c", "release_chain", stages=stages)])
    landing.add("catalog_items", [item("a", "CopyJob", "A", workspace_id=DEV)])
    files = [
        definition_part("linked", "overwritten"),
        unlinked_file,
        definition_part("linked", DEV),
        definition_part("raw", b"\xff"),
    ]
    landing.add("item_definitions", [definition_fetch("a", files)] * 2)
    plans.stage_promotion(spark, landing.root, output)
    created_item = (
        read_batch_table(spark, output, "deployed_items")
        .filter("outcome = 'created'")
        .first()
    )
    stored_files = [
        {"file_path": path, "payload": payload}
        for path, payload, _ in created_item.definition_files
    ]
    assert stored_files == [
        unlinked_file,
        definition_part("linked", PRD),
        definition_part("raw", b"\xff"),
    ]


def test_holds_unmappable_items_and_their_dependents(spark, promoted, produced):
    columns = "display_name", "hold_reason", "untranslated"
    held_items = collect_sorted_rows(flagged(spark, promoted, "promotions"), *columns)
    assert held_items == [
        ("Early", "reference_without_counterpart", "new.dev.example"),
        ("On early", "needed_item_not_created", None),
        ("On unnamed", "reference_without_counterpart", uid("unnamed")),
        ("Stuck", "reference_without_counterpart", uid("Unfetched")),
        ("Unfetched", "no_definition", None),
    ]
    assert not produced.keys() & {name for name, _, _ in held_items}


def test_creates_lakehouse_with_metadata_and_shortcuts(spark, promoted, produced):
    assert (
        json.loads(definition_texts(produced["Lake"])[0])["metadata"]["displayName"]
        == "Lake"
    )
    shortcuts_df = (
        Output(spark, promoted).read("shortcuts").filter(col("workspace_id") == PRD)
    )
    assert set(
        collect_sorted_rows(
            shortcuts_df, "shortcut_path", "lakehouse_id", "link_item_id"
        )
    ) == {
        ("new", produced["Lake"].item_id, produced["New"].item_id),
        ("own", "prd lake", PRD_STORE),
        ("taken", "prd lake", "prd lake"),
    }


def test_creates_folders_for_new_items_without_moving_existing_items(
    spark, promoted, produced
):
    (new_folder,) = Output(spark, promoted).read("folders_to_create").collect()
    assert (new_folder.workspace_id, new_folder.folder_path) == (PRD, "Gold/Deep")
    assert (produced["R"].folder_id, produced["N"].folder_id) == (
        new_folder.folder_id,
        None,
    )


def test_promotes_only_selected_items_from_selected_stage(spark, two_stages, output):
    filters = {"chain": "Shop", "stage": "Develop", "items": ["F.Dataflow", "R.Report"]}
    plan_df = plans.stage_promotion(spark, two_stages, output, **filters)
    assert collect_sorted_rows(plan_df, "display_name", "action") == [
        ("F", "create"),
        ("R", "hold"),
    ]
    changed_df = read_batch_table(spark, output, "deployed_items").filter(
        "outcome != 'untouched'"
    )
    assert collect_sorted_rows(changed_df, "display_name") == [("F",)]
    with pytest.raises(ValueError, match="no release chain"):
        plans.stage_promotion(spark, two_stages, output, chain="shop")


def test_lists_references_with_target_values(spark, two_stages):
    references_df = plans.promotion_references(spark, two_stages)
    subset_df = references_df.filter(
        col("source_item_id").isin(uid("Early"), uid("P"), uid("On twin"))
    )
    assert set(
        collect_sorted_rows(
            subset_df, "kind", "source_text", "occurrences", "target_text"
        )
    ) == {
        ("address", "dev.example", 1, "prd.example"),
        ("address", "new.dev.example", 1, None),
        ("item", uid("New"), 1, None),
        ("item", STORE, 1, PRD_STORE),
        ("workspace", DEV, 1, PRD),
        ("item", uid("twin"), 1, None),
        ("workspace_name", "/Shop-DEV;", 1, "/Shop-PRD;"),
    }


def test_setting_overrides_deployed_value_unless_cross_stage_reference(
    spark, two_stages, output
):
    settings_df = plans.promotion_settings(spark, two_stages, output)
    subset_df = settings_df.filter(col("source_item_id").isin(uid("N"), uid("M")))
    assert collect_sorted_rows(
        subset_df, "parameter_name", "target_value", "origin"
    ) == [
        ("DatabaseId", STORE.upper(), "source"),
        ("ServerEndpoint", "dev.example", "source"),
        ("max_tries", "30", "deployed"),
        ("server", "prd", "deployed"),
        ("tries", "9", "setting"),
    ]
    ignored_settings = collect_sorted_rows(
        flagged(spark, output, "promotion_settings"), "parameter_name", "problem"
    )
    assert ignored_settings == [("ServerEndpoint", "setting_points_into_other_stage")]


def test_remaps_file_named_like_main_file_of_another_item_type(spark, landing, output):
    stages = [{"workspace_id": DEV}, {"workspace_id": PRD}]
    landing.add("tenant_objects", [tenant_object("c", "release_chain", stages=stages)])
    landing.add("catalog_items", [item("n", "Notebook", "N", workspace_id=DEV)])
    file_names = ["notebook-content.py", "mashup.pq", "notes.txt"]
    landing.add(
        "item_definitions", [definition_fetch("n", dict.fromkeys(file_names, DEV))]
    )
    plans.stage_promotion(spark, landing.root, output)
    created_item = (
        read_batch_table(spark, output, "deployed_items")
        .filter("outcome = 'created'")
        .first()
    )
    assert unpack_definition(created_item.definition_files) == dict.fromkeys(
        file_names, PRD
    )


@pytest.mark.parametrize(
    ("on_conflict", "links"),
    [("overwrite", [PRD_STORE]), ("rename", ["prd lake", PRD_STORE])],
)
def test_shortcut_conflict_policy_is_idempotent(
    on_conflict, links, spark, two_stages, output
):
    for _ in range(2):
        plan_df = plans.shortcut_promotion(spark, two_stages, output, on_conflict)
    plan_rows = (
        plan_df.filter("target_lakehouse_id IS NOT NULL").sort("shortcut_no").collect()
    )
    expected = ["create", "conflict", "unresolved", "duplicate", "invalid"]
    assert [row.action for row in plan_rows] == expected
    assert flagged(spark, output, "shortcut_plan").count() == 4

    shortcuts_df = (
        Output(spark, output).read("shortcuts").filter("lakehouse_id = 'prd lake'")
    )
    sorted_shortcuts = shortcuts_df.sort("shortcut_path").collect()
    assert [row.link_item_id for row in sorted_shortcuts] == [PRD_STORE, *links]


def test_promoted_items_do_not_reference_source_stage(spark, output):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    refs_by_workspace = {}
    for row in pq.read_table(f"{source}/catalog_items.parquet").to_pylist():
        addresses = re.findall(
            r"'connection_string': '([^']+)'", repr(row["item_properties"])
        )
        workspace_id = row["workspace_id"]
        refs_by_workspace.setdefault(workspace_id, {workspace_id}).update(
            [row["item_id"], *addresses]
        )

    plan_df = plans.stage_promotion(spark, source, output).filter(
        "action IN ('create', 'update')"
    )
    deployed_df = read_batch_table(spark, output, "deployed_items")
    applied_df = plan_df.join(
        deployed_df, plan_df.target_item_id == deployed_df.item_id
    )
    decoded_files = expr(
        "transform(definition_files, file -> string(unbase64(file.payload)))"
    )
    text = lower(concat_ws(" ", decoded_files))
    rows = applied_df.select(
        "source_workspace_id", "target_workspace_id", text
    ).collect()
    assert len(rows) > 400
    for source_id, target_id, content in rows:
        source_only_refs = refs_by_workspace[source_id] - refs_by_workspace.get(
            target_id, set()
        )
        assert not [ref for ref in source_only_refs if ref.lower() in content]


def test_promotion_covers_all_items_without_data_loss(
    spark, source, tables, duck, output
):
    result = plans.stage_promotion(spark, source, output).collect()
    expected_sql = f"""
        SELECT c.chain_id, c.stage_no, source_item_id, target_item_id
        FROM ({build_sql("stage_comparison")}) c
        WHERE source_item_id IS NOT NULL AND source_item_id IS DISTINCT FROM target_item_id
          AND item_type <> 'Dashboard'"""
    actual = [
        (*row[:3], None if row.action == "create" else row.target_item_id)
        for row in result
    ]
    assert_same_rows(actual, duck.sql(expected_sql).fetchall())

    created_ids = [row.target_item_id for row in result if row.action == "create"]
    catalog_ids = {row["item_id"] for row in tables["catalog_items"]}
    deployed_rows = (
        read_batch_table(spark, output, "deployed_items").select("item_id").collect()
    )
    assert created_ids and sorted(row.item_id for row in deployed_rows) == sorted(
        [*catalog_ids, *created_ids]
    )
