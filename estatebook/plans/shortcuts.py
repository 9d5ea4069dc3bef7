"""Promote lakehouse shortcuts to the next release stage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    left,
    lit,
    sha1,
    struct,
    to_json,
    when,
)

from estatebook.catalog.items import ITEM_NAME_KEY, deduplicate_by_name
from estatebook.catalog.shortcuts import is_internal, get_lakehouse_shortcuts
from estatebook.functions.identifiers import is_derived_uuid
from estatebook.operators.joins import lookup, prefilter_by_keys
from estatebook.operators.ranking import first_per_key
from estatebook.plans.copies import WorkingCopy
from estatebook.plans.stages import (
    TARGET_WORKSPACE_COLUMN,
    get_stage_moves,
    get_stage_pairs,
)
from estatebook.plans.store import new_item_id
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# Options for when the target already has a different shortcut at the same path.
CONFLICT_POLICIES = ("keep", "overwrite", "rename")

_LINK_COLUMNS = ["link_workspace_id", "link_item_id"]
_CONTENT_COLUMNS = ["target_type", *_LINK_COLUMNS, "target_path", "connection_id"]
_SHORTCUT_KEY = ["lakehouse_id", "shortcut_path"]


def get_shortcuts_with_links(items: DataFrame) -> DataFrame:
    """Return `get_lakehouse_shortcuts` with the target workspace and item ids renamed to ``link_*``."""
    column_mapping = dict(zip(["target_workspace_id", "target_item_id"], _LINK_COLUMNS))
    return get_lakehouse_shortcuts(items).withColumnsRenamed(column_mapping)


def plan_shortcuts(
    moves: DataFrame, shortcuts: DataFrame, items: DataFrame
) -> DataFrame:
    """Map the promoted lakehouses' shortcuts, from `get_shortcuts_with_links`, to the target stage.

    Links within the source workspace are remapped to the matching target item in ``items``. The
    ``action`` is ``invalid``, ``duplicate``, ``unresolved``, ``create``, ``keep`` or ``conflict``.
    """
    is_valid = expr("(shortcut_path != '' AND target_type != '') IS TRUE")
    # A lakehouse's shortcuts come from a single catalog value, which bounds the window partition size.
    first_valid_no = F.min(when(is_valid, col("shortcut_no"))).over(
        Window.partitionBy(*_SHORTCUT_KEY)
    )
    flaw = when(~is_valid, "invalid").when(
        col("shortcut_no") > first_valid_no, "duplicate"
    )
    source_shortcuts = shortcuts.withColumn("flaw", flaw).withColumnRenamed(
        "lakehouse_id", "source_item_id"
    )
    linked_items = prefilter_by_keys(
        items, shortcuts.selectExpr("link_item_id AS item_id"), "item_id"
    )
    same_name_items = prefilter_by_keys(items, linked_items, ITEM_NAME_KEY[1:])
    remapped = _remap_links(
        lookup(moves, source_shortcuts, "source_item_id", "inner"),
        linked_items,
        same_name_items,
    )

    existing = first_per_key(shortcuts, _SHORTCUT_KEY, ["shortcut_no"]).select(
        *_SHORTCUT_KEY, struct(*_CONTENT_COLUMNS)
    )
    join_key = ["target_item_id", "shortcut_path"]
    action = (
        when(isnotnull("flaw"), col("flaw"))
        .when(is_internal() & ~col("is_linkable"), "unresolved")
        .when(isnull("present"), "create")
        .when(col("present") == struct(*_CONTENT_COLUMNS), "keep")
        .otherwise("conflict")
    )
    return lookup(remapped, existing.toDF(*join_key, "present"), join_key).select(
        "chain_id",
        "stage_no",
        col("source_item_id").alias("source_lakehouse_id"),
        "shortcut_no",
        col("target_item_id").alias("target_lakehouse_id"),
        "shortcut_path",
        *_CONTENT_COLUMNS,
        action.alias("action"),
        col(TARGET_WORKSPACE_COLUMN).alias("workspace_id"),
        coalesce("target_item_id", new_item_id(TARGET_WORKSPACE_COLUMN)).alias(
            "lakehouse_id"
        ),
    )


def get_shortcuts_to_upsert(
    existing: DataFrame, plan: DataFrame, on_conflict: str
) -> DataFrame:
    """Return the shortcuts that the plan inserts or overwrites, one per lakehouse and path.

    A renamed shortcut gets a content hash suffix, so reruns do not add it again.
    """
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(f"on_conflict must be one of {CONFLICT_POLICIES}")
    is_conflict_to_write = (col("action") == "conflict") & lit(on_conflict != "keep")
    upserts = plan.filter((col("action") == "create") | is_conflict_to_write)
    if on_conflict == "rename":
        suffix = when(
            is_conflict_to_write, left(sha1(to_json(struct(*_CONTENT_COLUMNS))), lit(8))
        )
        upserts = upserts.withColumn(
            "shortcut_path", concat_ws("_", "shortcut_path", suffix)
        )
        upserts = upserts.join(existing, _SHORTCUT_KEY, "left_anti")
    return first_per_key(
        upserts, _SHORTCUT_KEY, ["chain_id", "stage_no", "shortcut_no"]
    )


def promote_shortcuts(
    out: Output, moves: DataFrame, items: DataFrame, on_conflict: str
) -> DataFrame:
    """Publish ``shortcut_plan`` for the promoted lakehouses, apply it to ``shortcuts`` and return it."""
    shortcuts = materialize(get_shortcuts_with_links(items))
    needs_attention = col("action").isin("invalid", "unresolved", "conflict")
    plan = out.publish(
        "shortcut_plan", plan_shortcuts(moves, shortcuts, items), needs_attention
    )
    existing = first_per_key(shortcuts, _SHORTCUT_KEY, ["shortcut_no"])[
        "workspace_id", *_SHORTCUT_KEY, *_CONTENT_COLUMNS
    ]
    working_copy = WorkingCopy(
        out,
        "shortcuts",
        existing,
        _SHORTCUT_KEY,
        revise=partial(_drop_orphaned_shortcuts, items),
    )
    working_copy.save(get_shortcuts_to_upsert(existing, plan, on_conflict))
    return plan.drop("workspace_id", "lakehouse_id")


def _drop_orphaned_shortcuts(items: DataFrame, pending: DataFrame) -> DataFrame:
    """Drop pending shortcuts whose lakehouse was deleted or has landed under a different id."""
    ids = explode(array("item_id", new_item_id())).alias("lakehouse_id")
    lakehouses_by_id = (
        items.filter("item_type = 'Lakehouse'")
        .select(ids, "item_id")
        .groupBy("lakehouse_id")
    )
    catalog_flags = lakehouses_by_id.agg(
        expr("bool_or(lakehouse_id = item_id) AS is_listed")
    )
    has_lakehouse = coalesce("is_listed", is_derived_uuid(col("lakehouse_id")))
    return (
        lookup(pending, catalog_flags, "lakehouse_id")
        .filter(has_lakehouse)
        .drop("is_listed")
    )


def _remap_links(
    shortcuts: DataFrame, linked_items: DataFrame, same_name_items: DataFrame
) -> DataFrame:
    name_key = [TARGET_WORKSPACE_COLUMN, "link_type", "link_name"]
    link_names = linked_items.select(
        "workspace_id", "item_id", *ITEM_NAME_KEY[1:], lit(True)
    ).distinct()
    unique_items = deduplicate_by_name(same_name_items).select(
        *ITEM_NAME_KEY, "item_id"
    )
    with_names = lookup(
        shortcuts,
        link_names.toDF(*_LINK_COLUMNS, *name_key[1:], "is_listed"),
        _LINK_COLUMNS,
    )
    matched = lookup(
        with_names, unique_items.toDF(*name_key, "counterpart_id"), name_key
    )
    is_same_workspace = is_internal() & (
        col("link_workspace_id") == col("source_workspace_id")
    )
    replacements = zip(_LINK_COLUMNS, [TARGET_WORKSPACE_COLUMN, "counterpart_id"])
    is_linkable = when(is_same_workspace, isnotnull("counterpart_id")).otherwise(
        isnotnull("is_listed")
    )
    return matched.withColumn("is_linkable", is_linkable).withColumns(
        {
            link_col: when(is_same_workspace, col(new_col)).otherwise(col(link_col))
            for link_col, new_col in replacements
        }
    )


def shortcut_promotion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    on_conflict: str = "keep",
) -> DataFrame:
    """Recreate every lakehouse's shortcuts in the next stage, linked to that stage's own items.

    Publishes ``shortcut_plan``, with invalid, unresolved and conflicting shortcuts flagged, and
    maintains a working copy of ``shortcuts``. If the target has a different shortcut at the same
    path, ``on_conflict`` selects whether to ``keep`` it, ``overwrite`` it or ``rename`` the new one.
    """
    estate = Estate(spark, source)
    items = estate.catalog_items
    moves = get_stage_moves(
        get_stage_pairs(estate.tenant_objects), items.filter("item_type = 'Lakehouse'")
    )
    return promote_shortcuts(Output(spark, output), moves, items, on_conflict)
