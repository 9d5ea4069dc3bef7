"""Folder hierarchies: full paths and subtree totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    min_by,
    posexplode,
    reverse,
    struct,
    when,
    zeroifnull,
)

from estatebook.functions.text import empty_to_null
from estatebook.operators.chains import follow_chains
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

FOLDER_KEY = ["workspace_id", "folder_id"]


def _with_ancestors(folders: DataFrame, path_column: str) -> DataFrame:
    """Deduplicate folders and collect ``path_column`` from root to folder into ``trail``."""
    parent = empty_to_null("parent_folder_id")
    has_parent = parent.isNotNull()
    nodes = folders.select(
        *FOLDER_KEY, "list_pos", "display_name", "parent_folder_id"
    ).distinct()
    return follow_chains(
        nodes.select(
            *FOLDER_KEY,
            "list_pos",
            struct(*FOLDER_KEY).alias("node"),
            when(has_parent, struct("workspace_id", parent.alias("folder_id"))).alias(
                "next"
            ),
            struct("folder_id", has_parent.alias("has_parent")).alias("last"),
            col(path_column).alias("trail"),
        ),
        home="workspace_id",
    )


def folder_tree(folders: DataFrame) -> DataFrame:
    """Return one row per folder with its position in the workspace's folder hierarchy.

    ``tree_state`` is ``rooted``, ``orphan`` if the topmost known folder has an unknown parent, or
    ``loop`` for folders in or below a cycle, which have no path. ``directory`` joins the names from
    the root down; ``folder_path`` is the same with a leading ``/`` for orphans.
    """
    is_orphan = col("last.has_parent")
    state = when(isnull("last"), "loop").when(is_orphan, "orphan").otherwise("rooted")
    directory = array_join("trail", "/")
    return _with_ancestors(folders, "display_name").select(
        "folder_id",
        "workspace_id",
        state.alias("tree_state"),
        concat(when(is_orphan, "/").otherwise(""), directory).alias("folder_path"),
        (col("length") - 1).cast("int").alias("depth"),
        col("last.folder_id").alias("top_folder_id"),
        directory.alias("directory"),
        "list_pos",
    )


def compute_subtree_totals(folders: DataFrame, items: DataFrame) -> DataFrame:
    """Count the items, subfolders and levels under each folder that is not in or below a cycle.

    Items are pre-aggregated per folder, so only the counts are rolled up to the ancestors.
    """
    item_counts = items.groupBy(*FOLDER_KEY).agg(
        count_distinct("item_id").alias("items")
    )
    counts_by_ancestor = (
        _with_ancestors(folders, "folder_id")
        .join(item_counts, FOLDER_KEY, "left")
        .select(
            "workspace_id",
            zeroifnull("items").alias("items"),
            posexplode(reverse("trail")).alias("levels", "folder_id"),
        )
    )
    return counts_by_ancestor.groupBy("folder_id", "workspace_id").agg(
        min_by("items", "levels").alias("direct_items"),
        F.sum("items").alias("total_items"),
        (count("*") - 1).alias("subfolders"),
        F.max("levels").alias("levels_below"),
    )


def folder_paths(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Expand every workspace's folder tree into full paths, at any depth.

    Publishes ``folder_paths``, flagging folders in or below a cycle.
    """
    tree = folder_tree(Estate(spark, source).folders).drop("directory", "list_pos")
    return Output(spark, output).publish(
        "folder_paths", tree, col("tree_state") == "loop"
    )


def folder_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count the subfolders and items under each folder to find empty or oversized subtrees."""
    estate = Estate(spark, source)
    return compute_subtree_totals(estate.folders, estate.catalog_items)
