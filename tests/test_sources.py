"""Tests for reading landing data, publishing tables, and reading and writing directory trees."""

import json
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col

from estatebook import Estate, Output, catalog, definitions, exports
from estatebook.sources import tree as trees
from estatebook.sources.estate import read_json_documents
from estatebook.sources.scratch import materialize, release, replace_materialized
from estatebook.sources.tree import read_tree, write_tree
from tests.support import (
    definition_fetch,
    read_folder_files,
    folder,
    item,
    read_json_lines,
    role,
    collect_sorted_rows,
    workspace,
)

FILES_SCHEMA = "workspace_id string, file_path string, file_bytes binary"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="folders.parquet"):
        Estate(spark, tmp_path).read("folders")


def test_reads_lenient_json_with_explicit_schema(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        "// note\n{id: 1,\n name: 'é',}", encoding="utf-8-sig"
    )
    (tmp_path / "many.json").write_text('[{"id": 2}, {"id": 3, "other": true}]')
    schema = "id int, name string"
    documents_df = read_json_documents(spark, str(tmp_path), schema)
    assert collect_sorted_rows(documents_df) == [(1, "é"), (2, None), (3, None)]
    assert read_json_documents(spark, str(tmp_path / "missing"), schema).isEmpty()

    (tmp_path / "workspaces.json5").write_text(
        "[{workspace_id: 'w', /* kept by hand */},]"
    )
    assert collect_sorted_rows(Estate(spark, tmp_path).workspaces, "workspace_id") == [
        ("w",)
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_only_scratch_tables_can_be_released(spark, output):
    published_df = Output(spark, output).publish("numbers", spark.range(3))
    first_df = replace_materialized(
        published_df, published_df.selectExpr("id + 1 AS id")
    )
    (first_dir,) = {
        Path(file.removeprefix("file://")).parent for file in first_df.inputFiles()
    }
    release(first_df.select("id"))
    second_df = replace_materialized(first_df, first_df.selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(second_df) == [(2,), (3,), (4,)]
        and published_df.count() == 3
    )
    assert first_dir.parent.exists() and not first_dir.exists()


def test_large_workspace_is_written_by_multiple_tasks_as_one_document(
    spark, landing, output, as_if_large
):
    sizes = {"a": 2, "hot": 30_000, "hot too": 12_000, "none": 0, "z": 900}
    landing.add("workspaces", [workspace(ws_id, f'{ws_id} "[\r\n') for ws_id in sizes])
    user_ids = {
        ws_id: [f"{i:05}" for i in range(size)] for ws_id, size in sizes.items()
    }
    landing.add(
        "role_assignments",
        [role(w, u, "Viewer") for w in user_ids for u in user_ids[w]],
    )
    catalog.workspace_config(spark, landing.root, output)

    out = Output(spark, output)
    part_files = Path(out.current_version("workspace_config")).glob("part-*")
    assert (
        max(part.read_text().count("user_uuid") for part in part_files)
        < sizes["hot"] / 3
    )
    json_records = read_json_lines(output, "workspace_config")
    for documents in (json_records, out.read("workspace_config").collect()):
        actual = [
            (doc["workspace_id"], [r["user_uuid"] for r in doc["roles"]])
            for doc in documents
        ]
        assert sorted(actual) == sorted(user_ids.items())


def test_failed_publish_keeps_previous_version_current(spark, output):
    out = Output(spark, output)
    assert out.read("numbers") is None
    out.publish("numbers", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        out.publish(
            "numbers", spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL")
        )
    assert collect_sorted_rows(out.read("numbers")) == [(0,), (1,)]

    out.publish("numbers", out.read("numbers").selectExpr("id + 5 AS id"))
    assert collect_sorted_rows(out.read("numbers")) == [(5,), (6,)]


def test_flagged_rows_are_quarantined_and_logged(spark, output, caplog):
    out = Output(spark, output)
    df = spark.range(3).selectExpr("id", "IF(id = 1, 'odd', NULL) problem")
    assert collect_sorted_rows(out.publish_valid("numbers", df)) == [(0,), (2,)]
    quarantine_df = spark.read.parquet(f"{out.current_version('numbers')}/flagged=true")
    assert collect_sorted_rows(quarantine_df) == [(1, "odd")]
    assert (
        f"need attention: {out.current_version('numbers')}/flagged=true" in caplog.text
    )

    assert out.publish_valid("numbers", df.filter("id > 9")).isEmpty()
    assert out.read("numbers").columns == ["id", "problem", "flagged"]


def test_catalog_export_preserves_nulls_and_is_idempotent(spark, landing, output):
    landing.add("catalog_items", [item("a", "Report", "é📈")])
    catalog.catalog_records_export(spark, landing.root, output)
    assert catalog.catalog_records_export(spark, landing.root, output).count() == 1

    version_dir = Path(Output(spark, output).current_version("catalog_records"))
    line = "".join(
        file.read_text(encoding="utf-8") for file in version_dir.glob("*.json")
    )
    assert "é📈" in line
    assert json.loads(line)["shortcuts"] is None
    assert read_json_lines(output, "catalog_records") == [json.loads(line)]
    assert collect_sorted_rows(
        Output(spark, output).read("catalog_records"), "item_id"
    ) == [("a",)]


def test_write_tree_and_read_tree_round_trip(spark, tmp_path, caplog):
    files = [
        ("w", ".platform", b"{}"),
        ("w", "a b/_é [1]%20/.hidden", bytes(range(256))),
        ("other", "deep/er/empty", b""),
        ("other", "not really.gz", b"plain"),
    ]
    assert (
        write_tree(spark.createDataFrame(files, FILES_SCHEMA), tmp_path).collect() == []
    )
    (tmp_path / "w" / ".git").mkdir()
    (tmp_path / "w" / ".git" / "HEAD").write_text("not part of the checkout")
    (tmp_path / "w" / "circle").symlink_to(tmp_path)
    (tmp_path / "stray").write_text("in no workspace")
    assert collect_sorted_rows(read_tree(spark, tmp_path)) == sorted(files, key=repr)
    assert (
        "Left out 2 links or stray files" in caplog.text and "w/circle" in caplog.text
    )


def test_write_tree_range_partitions_single_checkout_evenly(
    spark, tmp_path, monkeypatch
):
    def report_partition_paths(root, batches):
        paths = [path for batch in batches for path in batch["file_path"].to_pylist()]
        report = {"workspace_id": "w", "file_path": " ".join(paths), "problem": ""}
        yield pa.RecordBatch.from_pylist([report])

    monkeypatch.setattr(trees, "_write_files", report_partition_paths)
    files_df = spark.range(4000, numPartitions=1).selectExpr(
        "'w' AS workspace_id",
        "md5(string(id)) || '/f' AS file_path",
        "X'' AS file_bytes",
    )
    partitions = sorted(
        row.file_path.split() for row in write_tree(files_df, tmp_path).collect()
    )
    assert [(path,) for paths in partitions for path in paths] == collect_sorted_rows(
        files_df, "file_path"
    )
    assert (
        max(map(len, partitions)) <= 1.5 * 4000 / spark.sparkContext.defaultParallelism
    )


def test_write_task_creates_each_directory_once(tmp_path, monkeypatch):
    mock_fs = Mock(wraps=fs.LocalFileSystem())
    monkeypatch.setattr(trees, "locate", lambda root: (mock_fs, root))
    paths = ["a/1", "a/2", "a/b c/1", "a/b/1", "a/b/2", "a/z", "ab/1"]
    base_row = {"workspace_id": "w", "problem": None, "file_bytes": b"x"}
    batches = [
        pa.RecordBatch.from_pylist([base_row | {"file_path": path}]) for path in paths
    ]
    assert not any(
        rejected.num_rows for rejected in trees._write_files(str(tmp_path), batches)
    )
    assert read_folder_files(tmp_path) == {f"w/{path}": b"x" for path in paths}
    assert mock_fs.create_dir.call_count == 4


def test_rejects_single_checkout_as_tree_root(spark, landing, tmp_path):
    (tmp_path / "checkout" / "src").mkdir(parents=True)
    with pytest.raises(ValueError, match="single checkout"):
        definitions.pack_item_definitions(
            spark, landing.root, checkout=tmp_path / "checkout"
        )


def test_write_tree_rejects_unsafe_and_unwritable_paths(spark, tmp_path):
    unsafe_paths = [
        ("..", "a"),
        ("w", "../../b"),
        ("w", "/c"),
        ("w", "./e"),
        ("w", None),
    ]
    files = [
        (*file, b"x")
        for file in [*unsafe_paths, ("w", "d" * 300), ("w", "f"), ("w", "f/g")]
    ]
    rejected_df = write_tree(
        spark.createDataFrame(files, FILES_SCHEMA), tmp_path / "inner" / "root"
    )
    expected = [(*file, "unsafe_path") for file in unsafe_paths] + [
        ("w", "f", "is_directory")
    ]
    expected.append(("w", "d" * 300, "File name too long"))
    assert collect_sorted_rows(rejected_df) == sorted(expected, key=repr)
    assert list(read_folder_files(tmp_path)) == ["inner/root/w/f/g"]


def test_definitions_round_trip_through_export_and_pack(spark, landing, tmp_path):
    files = {
        ".pbi/cache.abf": b"\x00\xff",
        ".platform": b"{}",
        "skip.me": b"",
        "x/a.log": b"",
    }
    source_fetch = definition_fetch("a", files)
    landing.add("folders", [folder("top", "src"), folder("sub", "Gold", "top")])
    landing.add("catalog_items", [item("a", "Report", "Sales", folder_id="sub")])

    tree = str(tmp_path / "tree")
    for version, version_files in enumerate(
        [files | {"lost later": b""}, files], start=1
    ):
        landing.add("item_definitions", [definition_fetch("a", version_files, version)])
        exports.export_all_items(spark, landing.root, tree=tree)
        expected = {
            f"w/src/Gold/Sales.Report/{path}": data
            for path, data in version_files.items()
        }
        assert read_folder_files(f"{tree}/v{version:06}") == expected

    packed_df = definitions.pack_item_definitions(
        spark,
        landing.root,
        checkout=tree,
        exclude_paths=["skip.me"],
        exclude_patterns=["*.log"],
    )
    (row,) = packed_df.filter(col("skipped_count") == 2).collect()
    assert json.loads(row.definition)["parts"] == [
        {
            "path": file["file_path"],
            "payload": file["payload"],
            "payloadType": "InlineBase64",
        }
        for file in source_fetch["definition_files"][:2]
    ]
