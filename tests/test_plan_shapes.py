"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from estatebook import (
    Estate,
    api,
    catalog,
    definitions,
    exports,
    plans,
    refreshes,
    templates,
)
from estatebook.api import json_cells
from estatebook.definitions.fetches import CurrentPayloads
from estatebook.exports.items import find_conflicting_items, build_export_files
from estatebook.functions import json_edit
from estatebook.operators import chains, layering
from estatebook.sources import listing, tree
from estatebook.templates.reports import bind_to_paths
from tests.support import (
    executed_plan,
    definition_fetch,
    item,
    collect_sorted_rows,
    tenant_object,
)


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def find_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_filters_and_projections_are_pushed_down(spark, source, written_plans):
    (polls_scan,) = find_file_scans(
        executed_plan(api.operation_outcomes(spark, source))
    )
    assert (
        "EqualTo(dataset,operations)" in polls_scan
        and "LessThanOrEqual(call_no,10)" in polls_scan
    )
    assert "headers" not in polls_scan

    (files_scan,) = find_file_scans(
        executed_plan(templates.report_bindings(spark, source))
    )
    assert "StringEndsWith(file_path,.Report/definition.pbir)" in files_scan

    models_plan = executed_plan(catalog.valid_semantic_models(spark, source))
    (items_scan,) = [
        scan
        for scan in find_file_scans(models_plan + written_plans[0])
        if "catalog_items" in scan
    ]
    assert "shortcuts" not in items_scan and "item_properties" not in items_scan


@pytest.mark.parametrize(
    "job",
    [api.git_update_outcomes, api.listing_completeness, templates.report_bindings],
)
def test_json_is_parsed_once(job, spark, source):
    assert executed_plan(job(spark, source)).count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [definitions.estate_inventory, plans.definition_drift, plans.stage_comparison],
)
def test_digest_only_jobs_do_not_shuffle_payloads(
    job, spark, source, as_if_large, capsys
):
    job(spark, source).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs
    assert not any(
        re.search("definition_files|file_bytes", columns) for columns in shuffle_inputs
    )


def test_joining_current_payloads_to_items_shuffles_payloads_once(
    spark, source, as_if_large, capsys
):
    estate = Estate(spark, source)
    payloads = CurrentPayloads(estate.item_definitions, estate.catalog_items)
    payloads.attach(estate.catalog_items, "item_id").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("definition_files" in columns for columns in shuffle_inputs) == 1


@pytest.fixture
def written_plans(monkeypatch):
    """Record the physical plan of each Parquet write during the test."""
    recorded_plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        recorded_plans.append(
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return recorded_plans


def test_promotion_shuffles_payloads_once(
    spark, landing, as_if_large, configure, exchanges
):
    configure({"spark.sql.adaptive.enabled": "false"})
    stages = [{"workspace_id": workspace_id} for workspace_id in "wp"]
    landing.add("tenant_objects", [tenant_object("c", "release_chain", stages=stages)])
    landing.add("catalog_items", [item("a", "CopyJob", "A")])
    landing.add("item_definitions", [definition_fetch("a", {"file": "x"})])
    assert collect_sorted_rows(
        plans.stage_promotion(spark, landing.root), "action"
    ) == [("create",)]
    assert sum("definition_files" in columns for columns in exchanges) == 1


@pytest.fixture
def exchanges(monkeypatch):
    """Record the schema of each shuffle that feeds a Parquet write. Requires AQE to be disabled."""
    shuffle_schemas = []
    original_write = DataFrameWriter.parquet

    def visit(node):
        if node.nodeName() == "Exchange":
            shuffle_schemas.append(node.schema().catalogString())
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    def write_spy(writer, *args, **kwargs):
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return shuffle_schemas


def test_export_reshuffles_payloads_only_for_conflicting_items(
    spark, landing, as_if_large
):
    names = ["Alone", "Twin", "Twin", "Outer", "Outer.Report/Inner", "v1.2/A", "v1.2/B"]
    landing.add(
        "catalog_items", [item(str(n), "Report", name) for n, name in enumerate(names)]
    )
    landing.add(
        "item_definitions",
        [definition_fetch(str(n), {"file": "x"}) for n in range(len(names))],
    )
    estate = Estate(spark, landing.root)
    conflicts_df = find_conflicting_items(catalog.item_paths(spark, landing.root))
    assert collect_sorted_rows(conflicts_df) == [("1",), ("2",), ("3",), ("4",)]
    plan = executed_plan(build_export_files(estate))
    assert (
        len([scan for scan in find_file_scans(plan) if "definition_files" in scan]) == 1
    )


@pytest.mark.parametrize("job", [exports.export_all_items, plans.deploy_plan])
def test_workspace_filter_is_pushed_down(job, spark, source, tables, written_plans):
    workspace_id = next(
        row["workspace_id"]
        for row in tables["repo_files"]
        if "src/" in row["file_path"]
    )
    result = job(spark, source, workspaces=[workspace_id])
    assert collect_sorted_rows(result.select("workspace_id").distinct()) == [
        (workspace_id,)
    ]
    tables = "catalog_items.parquet|folders.parquet|repo_files.parquet"
    source_scans = [
        scan
        for scan in find_file_scans("\n".join(written_plans))
        if re.search(tables, scan)
    ]
    assert source_scans and all(
        f"EqualTo(workspace_id,{workspace_id})" in scan for scan in source_scans
    )


def test_api_responses_are_scanned_once(spark, source, written_plans):
    api.item_listing_ingest(spark, source)
    assert "\n".join(written_plans).count("api_responses.parquet") == 1


def test_reports_are_rebound_without_python_udfs(spark, source):
    assert "Python" not in executed_plan(
        bind_to_paths(Estate(spark, source).repo_files)
    )


def test_scalar_uses_subquery_instead_of_cross_join(spark, source):
    plan = executed_plan(refreshes.stale_model_tables(spark, source))
    assert "Subquery" in plan
    assert not re.search("CartesianProduct|NestedLoopJoin", plan)


def test_task_code_unpickles_without_the_package_installed():
    task_code = [
        json_cells.explode_cells,
        json_edit._edit_batch,
        chains._follow_in_blocks,
        layering._resolve_blocks,
        listing.CheckoutListing,
        tree._read_files,
        tree._write_files,
    ]
    script = "import pickle, sys; sys.modules['estatebook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task_code), check=True
    )
