"""Lakehouse shortcuts: links to data stored in another item or outside the tenant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct, when

from estatebook.catalog.items import deduplicate_items
from estatebook.functions.identifiers import ZERO_UUID
from estatebook.operators.chains import follow_chains
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize

# Target type of shortcuts that point to an item within the tenant.
INTERNAL_TARGET = "OneLake"


def is_internal() -> Column:
    """Return whether a `get_lakehouse_shortcuts` row targets an item in the tenant; never null."""
    return col("target_type").eqNullSafe(INTERNAL_TARGET)


def get_lakehouse_shortcuts(items: DataFrame) -> DataFrame:
    """Deduplicate lakehouses and explode their shortcuts, with a zero-based ``shortcut_no``."""
    lakehouses = deduplicate_items(
        items.filter("item_type = 'Lakehouse' AND shortcuts IS NOT NULL")
    )
    return lakehouses.selectExpr(
        "item_id AS lakehouse_id",
        "posexplode(shortcuts) AS (shortcut_no, target)",
        "workspace_id",
    ).select("lakehouse_id", "shortcut_no", "workspace_id", "target.*")


def _with_target_types(items: DataFrame) -> DataFrame:
    """Return shortcuts with ``artifact_type``, the target's item type for internal shortcuts."""
    targets = items.selectExpr(
        "workspace_id AS target_workspace_id", "item_id AS target_item_id", "item_type"
    ).distinct()
    joined = lookup(
        get_lakehouse_shortcuts(items),
        targets,
        ["target_workspace_id", "target_item_id"],
    )
    return joined.withColumn("artifact_type", when(is_internal(), col("item_type")))


def build_portable_shortcuts(items: DataFrame) -> DataFrame:
    """Convert shortcuts to a form that can be deployed to another workspace.

    Internal shortcuts include their target's type and use the zero UUID as the target workspace id
    when the target is in the same workspace.
    """
    is_same_workspace = is_internal() & (
        col("target_workspace_id") == col("workspace_id")
    )
    target_workspace = when(is_same_workspace, ZERO_UUID).otherwise(
        col("target_workspace_id")
    )
    return _with_target_types(items).select(
        "lakehouse_id",
        "shortcut_no",
        "workspace_id",
        "shortcut_path",
        expr("lower(left(target_type, 1)) || substr(target_type, 2)").alias(
            "target_kind"
        ),
        target_workspace.alias("target_workspace_id"),
        "target_item_id",
        "target_path",
        "connection_id",
        "artifact_type",
    )


def resolve_shortcut_chains(items: DataFrame) -> DataFrame:
    """Resolve each shortcut chain's origin: ``item``, ``external``, ``missing`` or ``loop``."""
    shortcuts = materialize(_with_target_types(items))
    node = struct("lakehouse_id", "shortcut_no")
    target_keys = ["target_workspace_id", "target_item_id", "target_path"]
    path_lookup = shortcuts.groupBy(
        "workspace_id", "lakehouse_id", "shortcut_path"
    ).agg(F.min(node))
    origin = (
        when(~is_internal(), "external")
        .when(isnull("artifact_type"), "missing")
        .otherwise("item")
    )
    nodes = lookup(
        shortcuts, path_lookup.toDF(*target_keys, "onward"), target_keys
    ).select(
        "lakehouse_id",
        "shortcut_no",
        "workspace_id",
        node.alias("node"),
        when(is_internal(), col("onward")).alias("next"),
        struct(origin.alias("origin"), *target_keys[1:], "connection_id").alias("last"),
    )
    return follow_chains(nodes, home="workspace_id").selectExpr(
        "lakehouse_id",
        "shortcut_no",
        "coalesce(last.origin, 'loop') AS origin",
        "int(length) AS hops",
        "last.target_item_id AS origin_item_id",
        "last.target_path AS origin_path",
        "last.connection_id AS origin_connection_id",
    )


def shortcut_metadata(spark: SparkSession, source: str) -> DataFrame:
    """Make every lakehouse shortcut portable between workspaces."""
    return build_portable_shortcuts(Estate(spark, source).catalog_items)


def shortcut_origins(spark: SparkSession, source: str) -> DataFrame:
    """Resolve chained shortcuts to their underlying data location."""
    return resolve_shortcut_chains(Estate(spark, source).catalog_items)
