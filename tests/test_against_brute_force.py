"""Compare jobs that cannot be expressed in SQL with per-file Python reference implementations."""

import json
import posixpath
import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest

from estatebook import api, exports, plans, templates
from estatebook.specification import build_sql
from tests import brute_force
from tests.brute_force import (
    MALFORMED,
    PLACEHOLDER_PATTERN,
    get_nested,
    try_parse_json,
    readable_files,
)
from tests.support import assert_same_rows


def compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def with_compact_json(rows):
    """Normalize the JSON in each row's last column to compact, single-line form."""
    return [(*row[:-1], row[-1] and compact(json.loads(row[-1]))) for row in rows]


@pytest.mark.parametrize("family", ["model", "notebook", "dataflow"])
def test_replaces_values_with_placeholders(family, spark, source, tables):
    expected = [
        (*file.key, *brute_force.hide(family, file.text, file.name))
        for file in readable_files(tables, family)
    ]
    job = getattr(templates, f"{family}_to_placeholders")
    assert any(row[2] for row in expected)
    assert_same_rows(job(spark, source).collect(), expected)


@pytest.mark.parametrize("family", ["model", "notebook", "copy_activity", "dataflow"])
def test_replaces_placeholders_with_values(family, spark, source, tables):
    expected = [
        (*file.key, *brute_force.fill(family, file.text, file.name, file.settings))
        for file in readable_files(tables, family)
    ]
    job = getattr(templates, f"{family}_from_placeholders")
    assert any(row[2] for row in expected)
    assert_same_rows(job(spark, source).collect(), expected)


def test_templatizes_copy_activities(spark, source, tables):
    expected = []
    for file in readable_files(tables, "copy_activity"):
        document = try_parse_json(file.text)
        if document is not MALFORMED:
            replacements = brute_force.templatize_copy_steps(document)
            expected.append(
                (
                    *file.key,
                    len(replacements),
                    "\n".join(replacements),
                    compact(document),
                )
            )
    result = templates.copy_activity_to_placeholders(spark, source).collect()
    assert_same_rows(with_compact_json(result), expected)


def test_unresolved_placeholders(spark, source, tables):
    rendered = brute_force.rendered_texts(tables)
    expected = []
    for row in tables["repo_files"]:
        key = row["workspace_id"], row["file_path"]
        family, _, text = rendered.get(
            key, ("other", None, brute_force.try_decode(row["file_bytes"]))
        )
        counts = Counter(PLACEHOLDER_PATTERN.findall(text or ""))
        expected += [(*key, name, family, count) for name, count in counts.items()]
    assert_same_rows(
        templates.unresolved_placeholders(spark, source).collect(), expected
    )


def test_placeholder_round_trip(spark, source, tables):
    expected = []
    for family, extract_values in brute_force.VALUES.items():
        for file in readable_files(tables, family):
            _, template = brute_force.hide(family, file.text, file.name)
            _, restored = brute_force.fill(
                family, template, file.name, extract_values(file.text)
            )
            outcome = (
                ("restored", None) if restored == file.text else ("altered", restored)
            )
            outcome = ("untouched", None) if template == file.text else outcome
            expected.append((*file.key, family, *outcome))
    assert {row[3] for row in expected} == {"untouched", "restored", "altered"}
    assert_same_rows(
        templates.placeholder_round_trip(spark, source).collect(), expected
    )


def test_find_and_replace(spark, source, tables):
    expected = []
    for row in tables["repo_files"]:
        text = row["file_bytes"].decode(errors="replace")
        counts = []
        for rule in templates.replacing.PRODUCTION_RULES:
            path_match = re.search(rule.path_pattern, row["file_path"])
            text, count = (
                re.subn(rule.find, rule.replacement, text) if path_match else (text, 0)
            )
            counts.append(count)
        if any(counts):
            expected.append((row["workspace_id"], row["file_path"], *counts, text))
    assert_same_rows(templates.find_and_replace(spark, source).collect(), expected)


def test_reports_are_rebound_by_path(spark, source, tables):
    directories = defaultdict(set)
    for row in tables["repo_files"]:
        segments = row["file_path"].split("/")
        for depth, segment in enumerate(segments[:-1], start=1):
            directories[row["workspace_id"], segment].add("/".join(segments[:depth]))

    def rebind_report(file):
        document = try_parse_json(file.text)
        if not isinstance(document, dict):
            return "malformed", None, None, None
        if "byPath" in (get_nested(document, "datasetReference", dict) or {}):
            return "already_by_path", None, None, None
        if brute_force.catalog_name(document) is None:
            return "no_model_name", None, None, None
        name = brute_force.catalog_name(document).strip('"')
        model_dirs = directories[file.key[0], f"{name}.SemanticModel"]
        if not model_dirs:
            return "model_not_found", name, None, None
        path = posixpath.relpath(f"/{min(model_dirs)}", f"/{file.folder}")
        document["datasetReference"] = {"byPath": {"path": path}}
        return "rebound", name, path, compact(document)

    expected = [
        (*file.key, *rebind_report(file))
        for file in brute_force.main_files(tables, "report")
    ]
    result = templates.rebind_reports_by_path(spark, source).collect()
    assert_same_rows(with_compact_json(result), expected)


def test_reports_are_rebound_by_connection(spark, source, tables):
    result = templates.rebind_reports_by_connection(spark, source).collect()
    expected = [
        (*key, *values) for key, values in brute_force.connections(tables).items()
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    for row in result:
        assert (row.new_text is not None) == (row.outcome == "rebound")
        if row.new_text:
            document = json.loads(row.new_text)
            assert document.pop("$schema")
            by_connection = {
                "byConnection": {"connectionString": row.connection_string}
            }
            assert document == {"version": "4.0", "datasetReference": by_connection}


def test_release_build(spark, source, tables, duck):
    rendered = defaultdict(list)
    reports = brute_force.connections(tables)
    for (workspace, path), (_, old, new) in brute_force.rendered_texts(tables).items():
        rendered[workspace].append(
            (path, old != new, len(PLACEHOLDER_PATTERN.findall(new)))
        )

    expected = []
    columns = "workspace_id, item_path, step_no, action, item_id"
    for step in duck.sql(
        f"SELECT {columns} FROM ({build_sql('deploy_plan')})"
    ).fetchall():
        workspace, folder, _, action, _ = step
        item_files = [
            file for file in rendered[workspace] if file[0].startswith(f"{folder}/")
        ]
        changed_count = sum(file[1] for file in item_files)
        unresolved_count = sum(file[2] for file in item_files)
        outcome = reports.get((workspace, f"{folder}/definition.pbir"), [None])[0]
        is_ready = (
            action != "skip" and not unresolved_count and outcome in (None, "rebound")
        )
        expected.append((*step, changed_count, unresolved_count, outcome, is_ready))
    assert_same_rows(plans.release_build(spark, source).collect(), expected)


def test_deployment_matches_sequential_plan_execution(spark, source, tables, duck):
    fetches = sorted(tables["item_definitions"], key=lambda row: row["fetched_at"])
    file_counts = {
        row["item_id"]: len(row["definition_files"] or []) for row in fetches
    }
    catalog = {}
    for row in tables["catalog_items"]:
        item_key = (row["workspace_id"], row["item_type"], row["display_name"])
        item_id = row["item_id"]
        catalog[item_id] = (
            *item_key,
            item_id,
            "untouched",
            None,
            file_counts.get(item_id, 0),
        )

    steps_sql = f"""
        SELECT workspace_id, item_type, display_name, item_id, item_path, file_count
        FROM ({build_sql("deploy_plan")}) NATURAL JOIN ({build_sql("pack_item_definitions")})
        WHERE action <> 'skip' ORDER BY step_no"""
    for *item_key, item_id, path, file_count in duck.sql(steps_sql).fetchall():
        outcome = "updated" if item_id else "created"
        catalog[item_id or tuple(item_key)] = (
            *item_key,
            item_id,
            outcome,
            path,
            file_count,
        )

    result = plans.deploy_all_items(spark, source).collect()
    assert_same_rows([row[:4] + row[5:] for row in result], catalog.values())
    assert len({row.item_id for row in result}) == len(result)
    assert all(row.existing_id in (None, row.item_id) for row in result)


def test_warehouse_files(spark, source, duck):
    deduped_warehouses = f"""
        SELECT workspace_id, item_path, item_id, display_name, description
        FROM ({build_sql("placed_items")})
        WHERE item_type = 'Warehouse' AND is_safe AND display_name NOT ILIKE '%staging%'
        QUALIFY row_number() OVER (
            PARTITION BY workspace_id, item_path ORDER BY list_pos DESC, item_id DESC) = 1"""
    deduped_warehouses = duck.sql(deduped_warehouses).fetchall()
    result = exports.export_warehouses(spark, source).collect()
    files = {row[:2]: row for row in result}
    assert len(result) == 4 * len(deduped_warehouses)
    for workspace, path, item_id, name, description in deduped_warehouses:
        file_names = (
            ".platform",
            "DefaultSemanticModel.txt",
            f"{name}.sqlproj",
            "xmla.json",
        )
        platform, marker, project, model = (
            files[workspace, f"{path}/{file}"] for file in file_names
        )
        metadata = {
            "type": "Warehouse",
            "displayName": name,
            "description": description,
        }
        assert platform[2:5] == (item_id, name, description)
        assert json.loads(platform.file_text)["metadata"] == metadata
        assert marker[2:] == (item_id, None, None, "Has default semantic model")
        assert ElementTree.fromstring(project.file_text).findtext(".//Name") == name
        assert json.loads(model.file_text)["compatibilityLevel"] == 1604


def calls_in_order(tables):
    calls = {
        (row["request_id"], row["call_no"]): row for row in tables["api_responses"]
    }
    valid_calls = [
        row
        for row in calls.values()
        if row["ok"] and isinstance(try_parse_json(row["body"]), dict)
    ]
    return sorted(
        valid_calls, key=lambda r: (r["requested_at"], r["request_id"], r["call_no"])
    )


def test_legacy_dataflows_are_exported_as_compact_json(spark, source, tables, duck):
    definitions = [
        row for row in calls_in_order(tables) if row["dataset"] == "legacy_definition"
    ]
    latest = {row["item_id"]: compact(json.loads(row["body"])) for row in definitions}
    expected = []
    for workspace, name, dataflow_id, *_ in duck.sql(
        build_sql("legacy_dataflow_config")
    ).fetchall():
        path = f"{name}.Dataflow/model.json"
        text = latest.get(dataflow_id)
        outcome = ("exported", text) if text else ("no_definition", None)
        outcome = ("refused", None) if {"", ".."} & set(path.split("/")) else outcome
        expected.append((workspace, name, dataflow_id, path, *outcome))
    assert_same_rows(exports.export_legacy_dataflows(spark, source).collect(), expected)


def test_legacy_dataflows_are_cleaned_for_import(spark, source, tables, duck):
    existing_keys = {
        row[:2] for row in duck.sql(build_sql("legacy_dataflow_config")).fetchall()
    }
    expected = []
    for row in sorted(tables["repo_files"], key=lambda row: row["file_path"]):
        if row["file_path"].endswith(".Dataflow/model.json"):
            # Regex cleanup is only safe because no string in these files resembles JSON syntax.
            text = row["file_bytes"].decode("utf-8-sig").replace("'", '"')
            text = re.sub(r"//.*|/\*.*?\*/|,(?=\s*[\]}])", "", text)
            model = try_parse_json(re.sub(r"(\w+):", r'"\1":', text))
            key = row["workspace_id"], get_nested(model, "name")
            action = (
                "invalid"
                if key[1] is None
                else "conflict" if key in existing_keys else "create"
            )
            existing_keys.add(key)
            cleaned = compact(model) if isinstance(model, dict) else None
            expected.append(
                (row["workspace_id"], row["file_path"], key[1], action, cleaned)
            )
    assert_same_rows(plans.deploy_legacy_dataflows(spark, source).collect(), expected)


def plain_cells(tables):
    def flatten(value, path):
        if not isinstance(value, dict):
            return [("_".join(path), value)]
        return [
            leaf
            for key, child in value.items()
            for leaf in flatten(child, [*path, key])
        ]

    type_names = {str: "string", bool: "boolean", list: "array", type(None): "null"}
    for row in calls_in_order(tables):
        body = json.loads(row["body"])
        records = body["value"] if isinstance(body.get("value"), list) else [body]
        for record_no, record in enumerate(records):
            for name, value in dict(
                flatten(record, []) if isinstance(record, dict) else []
            ).items():
                text = value if isinstance(value, str | None) else compact(value)
                yield row, record_no, name, type_names.get(type(value), "number"), text


def test_responses_are_flattened(spark, source, tables):
    expected = [
        (
            row["request_id"],
            row["call_no"],
            record_no,
            name,
            row["dataset"],
            value_type,
            text,
        )
        for row, record_no, name, value_type, text in plain_cells(tables)
    ]
    assert_same_rows(api.flatten_responses(spark, source).collect(), expected)


def test_infers_dataset_columns(spark, source, tables):
    datasets = defaultdict(lambda: defaultdict(list))
    for row, _, name, value_type, _ in plain_cells(tables):
        datasets[row["dataset"]][name].append((value_type, row["requested_at"]))
    expected = []
    for dataset, columns in datasets.items():
        for position, (name, cells) in enumerate(columns.items()):
            types, timestamps = zip(*cells)
            non_null_count = len(types) - types.count("null")
            distinct_types = ",".join(sorted(set(types)))
            expected.append(
                (
                    dataset,
                    name,
                    position,
                    len(types),
                    non_null_count,
                    distinct_types,
                    min(timestamps),
                )
            )
    assert_same_rows(api.dataset_columns(spark, source).collect(), expected)
