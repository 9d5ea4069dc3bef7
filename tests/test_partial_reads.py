"""Test that jobs scoped to a subset of the tenant list, open, scan and decode only that subset."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import raise_error, when

from estatebook import (
    Estate,
    definitions,
    definitions,
    exports,
    plans,
    streaming,
    templates,
)
from estatebook.definitions import fetches, unpack
from estatebook.sources import listing, tree
from tests.support import (
    executed_plan,
    definition_fetch,
    item,
    item_folder,
    definition_part,
    repo_file,
    collect_sorted_rows,
    tenant_object,
    uid,
    workspace,
)

ROLES = "workspaces_roles.json"
NOTEBOOK = "src/Gold/N.Notebook/notebook-content.py"
CELL = "# PARAMETERS CELL ***\nn = 1"
CHECKOUT = [
    repo_file(ROLES, [{"user_uuid": "p"}]),
    repo_file("docs/notes.md", ""),
    *item_folder("src/Gold/N.Notebook", "N", {"notebook-content.py": CELL}),
    *item_folder("src/R.Report", "R", {"report.json": "{}"}),
]


@pytest.fixture
def checkouts(tmp_path):
    for workspace_id in "abc":
        for file in CHECKOUT:
            path = tmp_path / "checkouts" / workspace_id / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_bytes"])
    return str(tmp_path / "checkouts")


@pytest.fixture
def touched(tmp_path, checkouts, monkeypatch):
    """Return a function that reports files ``opened`` or directories ``listed`` by any process."""
    read_files = tree._read_files
    list_entries = listing._entries
    log_path = str(tmp_path / "log")

    def log_access(kind, paths):
        with open(log_path, "a") as log_file:
            log_file.write("".join(f"{kind} {path}\n" for path in paths))

    def read_files_spy(root, paths):
        log_access("opened", paths.to_pylist())
        return read_files(root, paths)

    def list_entries_spy(filesystem, location):
        log_access("listed", [location.removeprefix(checkouts)])
        return list_entries(filesystem, location)

    def get_accessed_paths(kind):
        lines = Path(log_path).read_text().splitlines()
        return sorted(line.partition(" ")[2] for line in lines if line.startswith(kind))

    monkeypatch.setattr(tree, "_read_files", read_files_spy)
    monkeypatch.setattr(listing, "_entries", list_entries_spy)
    return get_accessed_paths


def test_role_sync_opens_only_roles_files(spark, landing, checkouts, touched):
    plan = plans.workspace_role_sync(spark, landing.root, checkout=checkouts)
    assert collect_sorted_rows(plan, "workspace_id", "action") == [
        (workspace_id, "add") for workspace_id in "abc"
    ]
    assert touched("opened") == [f"{workspace_id}/{ROLES}" for workspace_id in "abc"]
    assert set(touched("listed")) == {"", "/a", "/b", "/c"}


def test_deployment_reads_only_selected_workspaces(spark, landing, checkouts, touched):
    deployed_df = plans.deploy_all_items(
        spark, landing.root, checkout=checkouts, workspaces=["b", "x"]
    )
    assert collect_sorted_rows(deployed_df, "workspace_id", "display_name") == [
        ("b", "N"),
        ("b", "R"),
    ]
    assert {path[:2] for path in touched("listed")} == {"", "/b"}
    assert touched("opened") == sorted(f"b/{file['file_path']}" for file in CHECKOUT)


@pytest.mark.parametrize(
    "job",
    [
        definitions.pack_item_definitions,
        plans.deploy_folders,
        plans.release_build,
        plans.workspace_role_sync,
    ],
)
def test_job_lists_only_selected_workspaces(job, spark, landing, checkouts, touched):
    result = job(spark, landing.root, checkout=checkouts, workspaces=["c"])
    assert set(collect_sorted_rows(result, "workspace_id")) == {("c",)}
    assert {path[:2] for path in touched("listed")} == {"", "/c"}


def test_path_filters_are_applied_before_opening_files(
    spark, landing, checkouts, touched
):
    assert (
        templates.notebook_parameters(spark, landing.root, checkout=checkouts).count()
        == 3
    )
    assert plans.deploy_folders(spark, landing.root, checkout=checkouts).count() == 3
    assert set(touched("opened")) == {
        f"{workspace_id}/{NOTEBOOK}" for workspace_id in "abc"
    }


def test_release_opens_every_file_once(spark, landing, checkouts, touched):
    assert plans.release_build(spark, landing.root, checkout=checkouts).count() == 6
    assert len(touched("opened")) == len(set(touched("opened"))) == 3 * len(CHECKOUT)


@pytest.mark.parametrize(
    ("given", "home"), [("Shop DEV", "w"), ("w", "w"), ("new", "new")]
)
def test_single_checkout_resolves_workspace_by_name_or_id(
    given, home, spark, landing, checkouts
):
    landing.add(
        "workspaces", [workspace("w", "Shop DEV", list_pos=1), workspace("other", "w")]
    )
    checkout_spec = f"{given}={checkouts}/a"
    packed_df = definitions.pack_item_definitions(
        spark, landing.root, checkout=checkout_spec
    )
    assert (
        collect_sorted_rows(packed_df, "workspace_id", "file_count") == [(home, 2)] * 2
    )


FILTERS = {
    "a beginning": (
        [datasource.StringStartsWith(("file_path",), "src/Go")],
        "abc",
        [2, 3],
    ),
    "paths": (
        [datasource.In(("file_path",), (NOTEBOOK, ROLES, "src", None))],
        "abc",
        [0, 3],
    ),
    "a workspace": ([datasource.EqualTo(("workspace_id",), "c")], "c", range(6)),
    "nothing": (
        [datasource.EqualTo(("workspace_id",), workspace_id) for workspace_id in "ab"],
        "",
        [],
    ),
    "everything": ([], "abc", range(6)),
}


@pytest.mark.parametrize("tasks", [1, 50])
@pytest.mark.parametrize("name", FILTERS)
def test_listing_applies_pushed_down_filters(name, tasks, checkouts):
    filters, workspace_ids, file_indices = FILTERS[name]
    unsupported_filter = datasource.StringEndsWith(("file_path",), ".py")
    reader = listing.ListingReader(f"file:{checkouts}", None, tasks)
    assert list(reader.pushFilters([*filters, unsupported_filter])) == [
        unsupported_filter
    ]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    actual = [
        (row["workspace_id"], row["file_path"])
        for b in batches
        for row in b.to_pylist()
    ]
    assert sorted(actual) == sorted(
        (w, CHECKOUT[n]["file_path"]) for w in workspace_ids for n in file_indices
    )


def test_large_checkout_listing_is_balanced_across_partitions(checkouts):
    for i in range(400):
        Path(checkouts, "a", "src", f"{i}.Report").mkdir()
        Path(checkouts, "a", "src", f"{i}.Report", "file").touch()
    reader = listing.ListingReader(f"file:{checkouts}", None, 8)
    row_counts = [
        sum(map(len, reader.read(partition))) for partition in reader.partitions()
    ]
    assert sum(row_counts) == 400 + 3 * len(CHECKOUT) and max(row_counts) < 65


def test_single_workspace_export_prunes_landing_partitions(spark, land, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    workspace_ids = [f"w{i}" for i in range(12)]
    source = land()
    fetch_rows = [
        definition_fetch(w, {"f": w}, minute, workspace_id=w)
        for w in workspace_ids
        for minute in (0, 1)
    ]
    fetch_rows.append(
        definition_fetch("moved", {"f": "fetched elsewhere"}, workspace_id="w5")
    )
    input_dir = land(item_definitions=fetch_rows)
    for _ in range(2):
        counts_df = streaming.stream_definition_landing(spark, input_dir, source)
    assert collect_sorted_rows(counts_df) == sorted(
        ((w, 2 + (w == "w5")) for w in workspace_ids), key=repr
    )

    estate = Estate(spark, source)
    item_rows = [item(w, "Report", "R", workspace_id=w) for w in workspace_ids]
    items_df = spark.createDataFrame(
        [*item_rows, item("moved", "Report", "M", workspace_id="w3")]
    )
    items_df.write.parquet(f"{source}/catalog_items.parquet", "append")
    latest_df = fetches.get_latest_fetches(
        estate.item_definitions, items_df.filter("workspace_id = 'w3'")
    )
    (scan,) = [
        line
        for line in executed_plan(latest_df).splitlines()
        if "item_definitions" in line
    ]
    assert "PartitionFilters: [bucket" in scan and "In(workspace_id" in scan

    required_partitions = {
        f"bucket={bucket}" for (bucket,) in collect_sorted_rows(latest_df, "bucket")
    }
    all_files = list(
        Path(source, "item_definitions.parquet").glob("bucket=*/*.parquet")
    )
    assert (
        len(required_partitions) == 2 and len({file.parent for file in all_files}) > 8
    )
    for file in all_files:
        if file.parent.name not in required_partitions:
            corrupt_payloads(file)
    exported_df = exports.export_all_items(spark, source, workspaces=["w3"])
    assert collect_sorted_rows(exported_df, "file_path", "size_bytes") == [
        ("M.Report/f", 17),
        ("R.Report/f", 2),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        exports.export_all_items(spark, source)


def corrupt_payloads(file):
    """Corrupt the payload column of a Parquet file, leaving its other columns readable."""
    row_group = pq.read_metadata(file).row_group(0)
    content = bytearray(file.read_bytes())
    columns = map(row_group.column, range(row_group.num_columns))
    offset = next(
        col.data_page_offset
        for col in columns
        if col.path_in_schema.endswith("payload")
    )
    content[offset : offset + 12] = b"\xff" * 12
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (exports.export_all_items, {}),
        (exports.export_all_items, {"workspaces": ["w"]}),
        (plans.promotion_references, {}),
        (plans.stage_promotion, {}),
    ],
)
def test_stale_and_out_of_scope_fetches_are_not_decoded(
    job, options, spark, landing, monkeypatch
):
    sentinel = definition_part("f", "must not be decoded")
    original_check = unpack._checked

    def fail_on_sentinel(file, index):
        is_sentinel = file["payload"] == sentinel["payload"]
        return when(is_sentinel, raise_error("decoded")).otherwise(
            original_check(file, index)
        )

    monkeypatch.setattr(unpack, "_checked", fail_on_sentinel)
    stages = [{"workspace_id": workspace_id} for workspace_id in "wp"]
    landing.add("tenant_objects", [tenant_object("c", "release_chain", stages=stages)])
    landing.add("catalog_items", [item(uid("a"), "CopyJob", "A")])
    landing.add("item_definitions", [definition_fetch(uid("a"), [sentinel])])
    landing.add(
        "item_definitions", [definition_fetch(uid("a"), {"f": uid("a")}, minute=1)]
    )
    if options or job is not exports.export_all_items:
        landing.add(
            "catalog_items", [item("b", "CopyJob", "B", workspace_id="elsewhere")]
        )
        landing.add("item_definitions", [definition_fetch("b", [sentinel])])
    assert len(job(spark, landing.root, **options).collect()) == 1
