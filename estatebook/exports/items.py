"""Export fetched item definitions to a directory tree that mirrors each workspace's folders."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from estatebook import item_types
from estatebook.catalog.folders import folder_tree
from estatebook.catalog.items import (
    LIST_ORDER,
    get_user_created_models,
    deduplicate_items,
    with_item_paths,
)
from estatebook.catalog.names import resolve_in_workspaces
from estatebook.definitions import unpack
from estatebook.definitions.checkouts import ITEM_FOLDER_KEY
from estatebook.definitions.fetches import get_latest_fetches
from estatebook.definitions.main_files import FILE_KEY, explode_with_problems
from estatebook.exports.publishing import publish_files
from estatebook.functions import paths
from estatebook.functions.encoding import fingerprint
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import last_per_key
from estatebook.sources.estate import Estate, filter_by_workspaces
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize


def fetch_for_export(
    placed: DataFrame, definitions: DataFrame, keep: unpack.FileProjection
) -> DataFrame:
    """Deduplicate the items and add their current ``files`` and any export ``problem``."""
    problem = (
        when(isnull("item_path"), "unnamed")
        .when(~paths.is_safe(col("item_path")), "unsafe_name")
        .when(isnull("fetched_at"), "no_definition")
        .when(zeroifnull(array_size("files")) == 0, "empty_definition")
    )
    items = deduplicate_items(placed.select(*ITEM_FOLDER_KEY, "item_type", *LIST_ORDER))
    return unpack.with_current_files(items, definitions, keep).withColumn(
        "problem", problem
    )


def find_conflicting_items(placed: DataFrame) -> DataFrame:
    """Return the ``item_id`` of items whose folder equals, contains or is inside another item's."""
    folders = paths.ancestors(concat("item_path", lit("/")))
    key = ["workspace_id", "folder"]
    item_folders = placed.withColumn("folder", explode(folders)).filter(
        "contains(folder, '.')"
    )
    is_shared = expr(
        "min(item_id) != max(item_id) AND bool_or(folder = item_path) AS is_shared"
    )
    shared_folders = item_folders.groupBy(*key).agg(is_shared).filter("is_shared")
    return (
        lookup(item_folders, shared_folders, key, "left_semi")
        .select("item_id")
        .distinct()
    )


def build_export_layout(fetched_items: DataFrame) -> DataFrame:
    """Return one row per exported file, rejected file and item that cannot be exported.

    When several items have a file at the same path, keep the file from the item listed last.
    """
    # Give each row with a problem a unique key so that deduplication never drops it.
    problem_key = when(isnotnull("problem"), struct("item_id", "file_no"))
    files = _explode_files(fetched_items).withColumn("apart", problem_key)
    return last_per_key(files, [*FILE_KEY, "apart"], LIST_ORDER).drop(
        "apart", "list_pos"
    )


def fetch_and_build_layout(
    placed: DataFrame, fetch: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``fetch`` to the items and build their export layout.

    Only the files of items returned by `find_conflicting_items` are shuffled for deduplication.
    """
    conflicting_ids = find_conflicting_items(placed)
    non_conflicting, conflicting = (
        placed.join(conflicting_ids, "item_id", how)
        for how in ("left_anti", "left_semi")
    )
    return (
        _explode_files(fetch(non_conflicting))
        .drop("list_pos")
        .unionByName(build_export_layout(fetch(conflicting)))
    )


def build_export_files(
    estate: Estate,
    types: Sequence[str] | None = None,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Build the export layout with file bytes, optionally filtered by item type and workspace."""
    item_type = col("item_type")
    type_filter = (
        item_type != item_types.SQL_ENDPOINT_TYPE
        if types is None
        else item_type.isin(list(types))
    )
    items = filter_by_workspaces(estate.catalog_items, workspaces)
    folders = filter_by_workspaces(estate.folders, workspaces)
    placed = with_item_paths(items.filter(type_filter), folder_tree(folders))
    placed = materialize(placed.select(*ITEM_FOLDER_KEY, "item_type", *LIST_ORDER))
    definitions = estate.item_definitions
    selected_definitions = (
        definitions if workspaces is None else get_latest_fetches(definitions, placed)
    )
    return fetch_and_build_layout(placed, _make_bytes_fetcher(selected_definitions))


def compute_folder_totals(placed: DataFrame, files: DataFrame) -> DataFrame:
    """Aggregate the item count, file count and bytes written per item folder with a safe path."""
    folders = placed.filter(paths.is_safe(col("item_path"))).select(*ITEM_FOLDER_KEY)
    return (
        folders.unionByName(
            files.select(*ITEM_FOLDER_KEY, "size_bytes"), allowMissingColumns=True
        )
        .groupBy(*ITEM_FOLDER_KEY)
        .agg(
            count_if(isnull("size_bytes")).alias("item_count"),
            count("size_bytes").alias("file_count"),
            zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
        )
    )


def match_requests_to_items(
    resolved_references: DataFrame, placed: DataFrame
) -> DataFrame:
    """Join each resolved reference to its ``item``, which is null when there is no match."""
    item = struct(*ITEM_FOLDER_KEY, "item_type", *LIST_ORDER).alias("item")
    item_lookup = placed.select(
        "workspace_id", col("item_id").alias("resolved_id"), item
    )
    return lookup(
        resolved_references, item_lookup, ["workspace_id", "resolved_id"]
    ).selectExpr(
        "reference_id",
        "workspace_id IS NULL OR resolved_id IS NULL AS unresolved",
        "IF(kind IN ('item', item.item_type), item, NULL) AS item",
    )


def get_request_outcomes(requests: DataFrame, fetched_items: DataFrame) -> DataFrame:
    """Return the export outcome and file totals for each request from `match_requests_to_items`."""
    totals = fetched_items.filter("problem IS NULL").select(
        "item_id",
        _count_files("written").alias("file_count"),
        unpack.total(transform("files.file_bytes", octet_length)).alias("total_bytes"),
    )
    outcome = (
        when(col("unresolved"), "unresolved")
        .when(isnull("item_id"), "not_found")
        .when(~paths.is_safe(col("item_path")), "refused")
        .when(col("file_count") == 0, "no_files")
        .otherwise("exported")
    )
    return (
        lookup(
            requests.select("reference_id", "unresolved", "item.*"), totals, "item_id"
        )
        .fillna(0, ["file_count", "total_bytes"])
        .withColumn("outcome", outcome)
        .select(
            "reference_id",
            "outcome",
            "item_id",
            "item_path",
            "file_count",
            "total_bytes",
        )
    )


def audit_item_files(fetched_items: DataFrame) -> DataFrame:
    """Return each item's outcome and counts of files written, lost to conflicts and rejected."""
    written_counts = (
        build_export_layout(fetched_items)
        .filter("problem IS NULL")
        .groupBy("item_id")
        .count()
    )
    written_count = zeroifnull("count")
    lost_count = _count_files("written") - written_count
    rejected_count = _count_files(*unpack.REJECTED_VERDICTS)
    outcome = coalesce(
        "problem",
        when(lost_count + rejected_count > 0, "incomplete").otherwise("exported"),
    )
    return fetched_items.join(written_counts, "item_id", "left").select(
        "item_id",
        "workspace_id",
        "item_type",
        outcome.alias("outcome"),
        written_count.alias("files_written"),
        lost_count.alias("files_lost"),
        rejected_count.alias("files_refused"),
    )


def _explode_files(fetched_items: DataFrame) -> DataFrame:
    verdict = col("verdict")
    return (
        fetched_items.select("*", explode_with_problems(col("files")))
        .filter(~verdict.eqNullSafe("overwritten"))
        .withColumns(
            {
                "file_path": paths.join("item_path", "file_path"),
                "problem": coalesce("problem", when(verdict != "written", verdict)),
            }
        )
        .drop("files", "fetched_at", "verdict")
    )


def _count_files(*verdicts: str) -> Column:
    """Count an item's files with any of the given verdicts; 0 if the item is not exportable."""
    matching = F.filter("files.verdict", lambda verdict: verdict.isin(*verdicts))
    return when(isnull("problem"), size(matching)).otherwise(0).cast("long")


def _make_bytes_fetcher(definitions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    return partial(fetch_for_export, definitions=definitions, keep=unpack.keep_bytes)


def _publish(out: Output, table: str, layout: DataFrame, tree: str | None) -> DataFrame:
    files = layout.select("*", *fingerprint(col("file_bytes")))
    return publish_files(out, table, files, tree).filter("problem IS NULL")


def export_all_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tree: str | None = None,
    types: Sequence[str] | None = None,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Back up each item's current files to a tree that mirrors its workspace's folders.

    Publishes ``exported_items``, flagging rejected files and items that cannot be exported.
    If ``tree`` is set, the files are also written to that directory. ``types`` and
    ``workspaces`` filter the export by item type and workspace ID.
    """
    layout = build_export_files(Estate(spark, source), types, workspaces)
    files = _publish(Output(spark, output), "exported_items", layout, tree)
    return files.select(*FILE_KEY, "item_id", "size_bytes", "sha256")


def export_semantic_models(
    spark: SparkSession, source: str, output: str | None = None, tree: str | None = None
) -> DataFrame:
    """Export user-created semantic models from all workspaces and return totals per model folder.

    Publishes ``exported_models``, flagging rejected files and models that cannot be exported.
    """
    estate = Estate(spark, source)
    models = get_user_created_models(estate.catalog_items)
    placed = materialize(with_item_paths(models, folder_tree(estate.folders)))
    fetch = _make_bytes_fetcher(get_latest_fetches(estate.item_definitions, placed))
    layout = fetch_and_build_layout(placed, fetch)
    files = _publish(Output(spark, output), "exported_models", layout, tree)
    return compute_folder_totals(placed, files).withColumnRenamed(
        "item_count", "model_count"
    )


def export_requested_items(
    spark: SparkSession, source: str, output: str | None = None, tree: str | None = None
) -> DataFrame:
    """Export only the items requested by scripts and return the outcome of each request.

    Publishes ``requested_items``. An item requested multiple times is exported only once.
    """
    estate = Estate(spark, source)
    items = estate.catalog_items
    folders = estate.folders
    references = estate.name_references.filter("kind != 'folder'")
    resolved_references = resolve_in_workspaces(
        references, estate.workspaces, items, folders
    )
    placed = with_item_paths(deduplicate_items(items), folder_tree(folders))
    requests = materialize(match_requests_to_items(resolved_references, placed))

    requested_items = requests.filter("item IS NOT NULL").select("item.*").distinct()
    latest_fetches = get_latest_fetches(estate.item_definitions, requested_items)
    fetched_items = materialize(
        fetch_for_export(requested_items, latest_fetches, unpack.keep_bytes)
    )
    layout = fetch_and_build_layout(fetched_items, lambda df: df)
    _publish(Output(spark, output), "requested_items", layout, tree)
    return get_request_outcomes(requests, fetched_items)


def export_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report what a full export writes, rejects, loses to conflicts or omits per catalog item."""
    estate = Estate(spark, source)
    placed = with_item_paths(estate.catalog_items, folder_tree(estate.folders))
    skip_reason = when(col("item_type") == item_types.SQL_ENDPOINT_TYPE, "skipped_type")
    fetched_items = fetch_for_export(
        placed, estate.item_definitions, unpack.keep_nothing
    )
    return audit_item_files(
        materialize(
            fetched_items.withColumn("problem", coalesce(skip_reason, "problem"))
        )
    )
