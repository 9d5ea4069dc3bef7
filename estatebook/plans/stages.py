"""Pair adjacent stages of release chains and match their items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    when,
)

from estatebook import item_types
from estatebook.catalog.items import deduplicate_by_name
from estatebook.catalog.names import get_release_stages
from estatebook.definitions import unpack
from estatebook.definitions.comparison import diff_files
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate

TARGET_WORKSPACE_COLUMN = "target_workspace_id"
# Unique key of a move: one item's promotion from a stage to the next.
MOVE_KEY = ["chain_id", "stage_no", "source_item_id"]


def get_stage_pairs(objects: DataFrame) -> DataFrame:
    """Return the pairs of consecutive stages that both have a workspace."""
    pairs = get_release_stages(objects).selectExpr(
        "chain_id",
        "stage_no",
        "stage_workspace_id AS source_workspace_id",
        "next_workspace_id AS target_workspace_id",
    )
    return pairs.dropna()


def match_stage_items(
    pairs: DataFrame, items: DataFrame, item_col: Column
) -> DataFrame:
    """Return one row per stage pair, item type and name, with ``item_col`` from both sides.

    The resulting ``source`` and ``target`` columns are null on a side that lacks the item.
    ``items`` must be unique by workspace, type and name.
    """
    workspaces = array("source_workspace_id", "target_workspace_id")
    sides = pairs.select("*", posexplode(workspaces).alias("side", "workspace_id"))
    return (
        lookup(items, sides, "workspace_id", "inner")
        .groupBy(*pairs.columns, "item_type", "display_name")
        .agg(
            any_value(when(col("side") == 0, item_col), True).alias("source"),
            any_value(when(col("side") == 1, item_col), True).alias("target"),
        )
    )


def get_stage_moves(
    pairs: DataFrame, items: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate items by name and return the `match_stage_items` rows that have a source item.

    Includes both item ids. The ``source`` and ``target`` structs hold ``extra_columns`` from ``items``.
    """
    unique_items = deduplicate_by_name(
        items.filter(col("item_type") != item_types.SQL_ENDPOINT_TYPE)
    )
    return get_moves_from_deduplicated(pairs, unique_items, *extra_columns)


def get_moves_from_deduplicated(
    pairs: DataFrame, unique_items: DataFrame, *extra_columns: str
) -> DataFrame:
    """Like `get_stage_moves`, for items already deduplicated by workspace, type and name."""
    matched = match_stage_items(pairs, unique_items, struct("item_id", *extra_columns))
    return matched.filter("source IS NOT NULL").selectExpr(
        "*", "source.item_id AS source_item_id", "target.item_id AS target_item_id"
    )


def compare_stages(
    objects: DataFrame, items: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Compare each item between adjacent stages, ignoring its ``.platform`` file."""
    unique_items = deduplicate_by_name(
        items.filter(col("item_type") != item_types.SQL_ENDPOINT_TYPE)
    )
    content_files = F.filter(
        unpack.written("files"), lambda file: file["file_path"] != ".platform"
    )
    matched = match_stage_items(
        get_stage_pairs(objects),
        unpack.with_current_files(unique_items, definitions, unpack.keep_fingerprint),
        struct("item_id", content_files.alias("files")),
    )
    diff_count = size(diff_files(col("source.files"), col("target.files")))
    comparison = (
        when(isnull("target_item_id"), "only_source")
        .when(isnull("source_item_id"), "only_target")
        .when(col("differing_files") > 0, "different")
        .otherwise("same")
    )
    return matched.select(
        "chain_id",
        "stage_no",
        "item_type",
        "display_name",
        col("source.item_id").alias("source_item_id"),
        col("target.item_id").alias("target_item_id"),
        when(isnotnull("source") & isnotnull("target"), diff_count).alias(
            "differing_files"
        ),
    ).withColumn("comparison", comparison)


def stage_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare adjacent stages of every release chain to show what a promotion would add or change."""
    estate = Estate(spark, source)
    return compare_stages(
        estate.tenant_objects, estate.catalog_items, estate.item_definitions
    )
