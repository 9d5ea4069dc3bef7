"""Helpers for building small test tables and comparing results."""

import base64
import json
import uuid
from collections import Counter
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estatebook import Output
from estatebook.sources.schemas import SCHEMAS
from estatebook.sources.tables import BatchTable


class Landing:
    """A landing directory of appendable Parquet tables. Missing columns default to null."""

    def __init__(self, root):
        self.root = str(root)

    @classmethod
    def empty(cls, root):
        for table in SCHEMAS:
            Path(root, f"{table}.parquet").mkdir(parents=True)
        return cls(root)

    def add(self, table, rows):
        table_dir = Path(self.root, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        name = f"{len(list(table_dir.iterdir())):04}.parquet"
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        temp_path = table_dir / f".{name}"
        pq.write_table(
            pa.Table.from_pylist(list(rows), _arrow_schema(table)), temp_path
        )
        temp_path.rename(table_dir / name)


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def uid(name):
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def at(minutes):
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def as_bytes(content):
    if isinstance(content, dict | list):
        content = json.dumps(content, ensure_ascii=False)
    return content.encode() if isinstance(content, str) else content


def workspace(workspace_id, name, **more):
    return {"workspace_id": workspace_id, "list_pos": 0, "display_name": name} | more


def tenant_object(object_id, kind, name=None, **more):
    return {
        "object_id": object_id,
        "kind": kind,
        "list_pos": 0,
        "display_name": name,
    } | more


def role(scope_id, principal_id, role_name, scope_kind="workspace"):
    assignment = {
        "scope_id": scope_id,
        "principal_id": principal_id,
        "role_name": role_name,
    }
    return assignment | {"scope_kind": scope_kind, "principal": {"kind": "User"}}


def folder(folder_id, name, parent=None, **more):
    row = {
        "folder_id": folder_id,
        "workspace_id": "w",
        "list_pos": 0,
        "display_name": name,
    }
    return row | {"parent_folder_id": parent} | more


def item(item_id, item_type, name, **more):
    row = {
        "item_id": item_id,
        "workspace_id": "w",
        "list_pos": 0,
        "item_type": item_type,
    }
    return row | {"display_name": name} | more


def definition_part(path, content):
    return {"file_path": path, "payload": base64.b64encode(as_bytes(content)).decode()}


def definition_fetch(item_id, files, minute=0, **more):
    if isinstance(files, dict):
        files = [definition_part(path, content) for path, content in files.items()]
    row = {"item_id": item_id, "workspace_id": "w", "fetched_at": at(minute)}
    return row | {"definition_files": files} | more


def repo_file(path, content, workspace_id="w"):
    return {
        "workspace_id": workspace_id,
        "file_path": path,
        "file_bytes": as_bytes(content),
    }


def platform(name):
    return {"metadata": {"displayName": name}}


def item_folder(path, name, files=None):
    files = {".platform": platform(name), **(files or {})}
    return [
        repo_file(f"{path}/{rel_path}", content) for rel_path, content in files.items()
    ]


def parameter(item_path, list_pos, name, value, value_type="string", workspace_id="w"):
    return {
        "workspace_id": workspace_id,
        "item_path": item_path,
        "list_pos": list_pos,
        "parameter_name": name,
        "parameter_value": value,
        "parameter_type": value_type,
    }


def api_call(dataset, request_id, call_no, body, minute=0, **more):
    return {
        "request_id": request_id,
        "call_no": call_no,
        "dataset": dataset,
        "workspace_id": "w",
        "requested_at": at(minute),
        "landed_at": at(minute),
        "ok": True,
        "status_code": 200,
        "body": json.dumps(body) if isinstance(body, dict | list) else body,
    } | more


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(_to_hashable(element) for element in value)
    return bytes(value) if isinstance(value, bytearray) else value


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted in a deterministic order."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(_to_hashable, rows), key=repr)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats approximately."""

    def split_exact_and_floats(rows):
        pairs = [
            (
                tuple("float" if isinstance(value, float) else value for value in row),
                [value for value in row if isinstance(value, float)],
            )
            for row in map(_to_hashable, rows)
        ]
        pairs.sort(key=repr)
        return Counter(exact for exact, _ in pairs), [
            f for _, floats in pairs for f in floats
        ]

    (actual_counts, actual_floats), (expected_counts, expected_floats) = (
        split_exact_and_floats(actual),
        split_exact_and_floats(expected),
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (extra[:3], missing[:3]) == (
        [],
        [],
    ), f"surplus {extra[:3]}, missing {missing[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9)


def executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def flagged(spark, output, table):
    return Output(spark, output).read(table).where("flagged")


def read_batch_table(spark, output, table):
    return BatchTable.open(Output(spark, output), table).read()


def folder_size_bytes(folder):
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


def read_folder_files(root):
    file_paths = (path for path in Path(root).rglob("*") if path.is_file())
    files = {str(path.relative_to(root)): path.read_bytes() for path in file_paths}
    return {path: content for path, content in files.items() if "_SUCCESS" not in path}


def read_json_lines(output, table):
    """Read the JSON Lines records of the table's current version without Spark."""
    version_dir = Path(output, table, Path(output, table, "_CURRENT").read_text())
    text = "".join(
        file.read_text(encoding="utf-8") for file in sorted(version_dir.glob("part-*"))
    )
    return [json.loads(line) for line in text.split("\n") if line.strip()]


def unpack_definition(definition):
    """Decode a packed definition (JSON text or a list of rows) into file contents by path."""
    if isinstance(definition, str):
        definition = [list(file.values()) for file in json.loads(definition)["parts"]]
    return {path: base64.b64decode(payload).decode() for path, payload, _ in definition}
