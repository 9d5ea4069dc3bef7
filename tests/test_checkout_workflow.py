"""Round-trip tests between deployed items and templates, using real directories."""

import hashlib
import json

import pytest

from estatebook import Output, definitions, exports, plans, templates
from tests.support import (
    definition_fetch,
    read_folder_files,
    flagged,
    folder,
    item,
    parameter,
    definition_part,
    platform,
    collect_sorted_rows,
    uid,
    workspace,
)
from tests.test_promotion import (
    copy_pipeline_text,
    dataflow_text,
    model_text,
    report_text,
)

STORE = uid("store")
MAIN_FILES = {
    "M.SemanticModel/definition/expressions.tmdl": model_text("dev.example", STORE),
    "N.Notebook/notebook-content.py": '# PARAMETERS CELL ***\nserver = "dev"\ntries = 3\n',
    "F.Dataflow/mashup.pq": dataflow_text(STORE),
    "P.DataPipeline/pipeline-content.json": copy_pipeline_text(uid("w"), STORE),
    "Cut.DataPipeline/pipeline-content.json": '{"properties": ',
    "R.Report/definition.pbir": report_text("M", "Shop"),
}
IMAGE_BYTES = bytes(range(256))


def deploy(landing, folder_id=None):
    items, fetches = [], []
    for path, text in MAIN_FILES.items():
        (name, item_type), main_file = (
            path.split("/")[0].split("."),
            path.partition("/")[2],
        )
        items.append(item(name, item_type, name, folder_id=folder_id))
        fetches.append(
            definition_fetch(
                name,
                {".platform": platform(name), main_file: text, "logo": IMAGE_BYTES},
            )
        )
    landing.add("workspaces", [workspace("w", "Shop")])
    landing.add("catalog_items", items)
    landing.add("item_definitions", fetches)


def packed_files(definitions_df):
    """Return the base64 payload of each definition file, keyed by its path relative to ``src``."""
    return {
        f"{row.item_path[4:]}/{file['path']}": file["payload"]
        for row in definitions_df.collect()
        for file in json.loads(row.definition)["parts"]
    }


def test_export_templatize_render_and_pack_change_only_parameter_values(
    spark, landing, tmp_path
):
    landing.add("folders", [folder("top", "src")])
    landing.add("parameter_values", [parameter("src/N.Notebook", 0, "server", "prd")])
    landing.add(
        "parameter_values", [parameter("src/N.Notebook", 1, "tries", "3", "numeric")]
    )
    deploy(landing, "top")

    tree = f"{tmp_path}/exported"
    exports.export_all_items(spark, landing.root, tree=tree)
    exported = read_folder_files(f"{tree}/v000001/w/src")
    for job in (
        templates.notebook_to_placeholders,
        templates.notebook_from_placeholders,
    ):
        checkout = tree
        tree = f"{tmp_path}/{job.__name__}"
        assert collect_sorted_rows(
            job(spark, landing.root, checkout=checkout, tree=tree), "replaced"
        ) == [(2,)]

    notebook_path = "N.Notebook/notebook-content.py"
    expected = exported | {
        notebook_path: exported[notebook_path].replace(b'"dev"', b'"prd"')
    }
    packed = packed_files(
        definitions.pack_item_definitions(spark, landing.root, checkout=tree)
    )
    assert packed == {
        path: definition_part(path, content)["payload"]
        for path, content in expected.items()
    }
    assert read_folder_files(f"{tmp_path}/exported/v000001/w/src") == exported


def test_release_restores_values_extracted_by_templated_export(
    spark, landing, output, tmp_path
):
    deploy(landing)
    result_df = exports.export_templated_checkouts(spark, landing.root, output)
    templated_df = result_df.filter("treatment != 'copied'")
    assert collect_sorted_rows(
        templated_df, "item_id", "treatment", "replaced", "relative_path"
    ) == [
        ("F", "dataflow", 1, None),
        ("M", "model", 2, None),
        ("N", "notebook", 2, None),
        ("P", "copy_activity", 2, None),
        ("R", "report", 0, "../M.SemanticModel"),
    ]
    flagged_files = collect_sorted_rows(
        flagged(spark, output, "templated_files"), "item_id", "warning"
    )
    assert flagged_files == [("Cut", "malformed_json")]

    written_files = read_folder_files(f"{output}/checkouts/v000001/w")
    assert len(written_files) == result_df.count() == 18
    for row in result_df.collect():
        content = written_files[row.file_path]
        assert STORE.encode() not in content
        assert row.new_text == (None if row.treatment == "copied" else content.decode())
        omits_checksum = row.treatment in ("copy_activity", "report")
        assert row.sha256 == (
            None if omits_checksum else hashlib.sha256(content).hexdigest()
        )

    release_dir = f"{tmp_path}/built"
    plans.release_build(
        spark, landing.root, release_dir, f"{output}/checkouts", settings=output
    )
    packed = packed_files(Output(spark, release_dir).read("release"))
    for path, text in list(MAIN_FILES.items())[:-1]:
        assert packed[path] == definition_part(path, text)["payload"]


@pytest.mark.parametrize("start", ["", "src/"], ids=["an export", "a checkout"])
def test_templated_export_writes_new_tree_without_modifying_source(
    start, spark, landing, output, tmp_path
):
    notebook_path = "N.Notebook/notebook-content.py"
    for workspace_id in ("w", "other"):
        file = tmp_path / "tree" / workspace_id / f"{start}{notebook_path}"
        file.parent.mkdir(parents=True)
        file.write_text(MAIN_FILES[notebook_path])
    original_files = read_folder_files(tmp_path / "tree")

    exports.export_templated_checkouts(
        spark, landing.root, output, ["w"], f"{tmp_path}/tree"
    )
    ((path, template),) = read_folder_files(f"{output}/checkouts/v000001").items()
    assert path == f"w/src/{notebook_path}" and b"#{N_server}#" in template
    assert read_folder_files(tmp_path / "tree") == original_files
