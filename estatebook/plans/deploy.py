"""Deploy checkouts by mapping local item folders to workspace items."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnull,
    lit,
    min_by,
    split,
    when,
)

from estatebook import item_types
from estatebook.catalog.items import ITEM_NAME_KEY, deduplicate_by_name
from estatebook.definitions.checkouts import (
    ITEM_FOLDER_KEY,
    START_PATH,
    read_checkout_files,
    should_pack,
    select_item_files,
    collect_packed_files,
)
from estatebook.functions import json, paths
from estatebook.functions.encoding import utf8_text
from estatebook.functions.evaluation import let, evaluate_once
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import with_row_number
from estatebook.plans.store import DeployedItems, new_item_id
from estatebook.sources.estate import Estate, filter_by_workspaces
from estatebook.sources.output import Output


def platform_display_name() -> Column:
    """Extract the display name from a ``.platform`` row of `select_item_files`; otherwise null."""
    name = let(
        json.parse(utf8_text(col("file_bytes"))),
        lambda platform: json.get_string(platform, "$.metadata.displayName"),
    )
    return when(col("relative_path") == ".platform", name)


def find_local_items(files: DataFrame, start_path: str = START_PATH) -> DataFrame:
    """Return one row per item folder, with the ``display_name`` from its ``.platform`` file."""
    return (
        select_item_files(files, start_path)
        .withColumn("stated_name", evaluate_once(platform_display_name()))
        .groupBy(*ITEM_FOLDER_KEY, "item_type")
        .agg(F.max("stated_name").alias("display_name"))
    )


def with_deployed_ids(items: DataFrame, deployed: DataFrame) -> DataFrame:
    """Add the ``item_id`` of the deployed item with the same workspace, type and name, if any."""
    return lookup(
        items,
        deduplicate_by_name(deployed).select(*ITEM_NAME_KEY, "item_id"),
        ITEM_NAME_KEY,
    )


def target_folder(start_path: str) -> Column:
    """Return an item's workspace folder: its parent path relative to ``start_path``.

    The path is truncated at the next occurrence of ``start_path``, if any.
    """
    return get(split(paths.parent("item_path"), re.escape(f"{start_path}/")), 1)


def plan_deployment(
    files: DataFrame, deployed: DataFrame, start_path: str = START_PATH
) -> DataFrame:
    """Assign each item folder an action and a step number within its workspace's deployment.

    Folders without a display name are skipped. If several folders map to an item that is not yet
    deployed, the first creates it and the rest update it.
    """
    type_rank = array_position(
        lit(list(item_types.DEPLOYABLE_TYPES)), col("item_type")
    ).cast("int")
    local_items = find_local_items(files, start_path).withColumn("type_rank", type_rank)
    steps = with_row_number(
        local_items, ["workspace_id"], ["type_rank", "item_path"], "step_no"
    )
    first_paths = steps.groupBy(*ITEM_NAME_KEY).agg(
        F.min("item_path").alias("first_path")
    )
    action = (
        when(isnull("display_name"), "skip")
        .when(isnull("item_id") & (col("item_path") == col("first_path")), "create")
        .otherwise("update")
    )
    return lookup(
        steps, with_deployed_ids(first_paths, deployed), ITEM_NAME_KEY
    ).select(
        *ITEM_FOLDER_KEY,
        "item_type",
        "type_rank",
        "display_name",
        action.alias("action"),
        "item_id",
        target_folder(start_path).alias("target_folder"),
        "step_no",
    )


def deploy_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    start_path: str = START_PATH,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Plan each workspace's deployment: the action, order and target folder of every item.

    Publishes ``deploy_plan``, with skipped folders flagged. ``workspaces`` filters by workspace id.
    """
    estate = Estate(spark, source)
    files = read_checkout_files(estate, checkout, start_path, workspaces)
    plan = plan_deployment(
        files, filter_by_workspaces(estate.catalog_items, workspaces), start_path
    )
    return Output(spark, output).publish("deploy_plan", plan, col("action") == "skip")


def deploy_all_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    start_path: str = START_PATH,
    types: Sequence[str] = item_types.DEPLOYABLE_TYPES,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Deploy all checkouts: upsert every local item into the store, leaving other items unchanged.

    Maintains ``deployed_items``, reconciled with each new landed snapshot, and publishes
    ``deployed_folders`` with skipped folders quarantined. If several folders map to one item, the
    first determines where it is created and the last provides its definition. ``types`` and
    ``workspaces`` filter by item type and workspace id.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    store = DeployedItems(estate, out)
    files = read_checkout_files(estate, checkout, start_path, workspaces, reused=True)
    local_items = find_local_items(files, start_path).filter(
        col("item_type").isin(list(types))
    )
    local_items = with_deployed_ids(
        local_items, filter_by_workspaces(store.items, workspaces)
    )
    problem = when(isnull("display_name"), "no_name_in_platform_file")
    valid_items = out.publish_valid(
        "deployed_folders", local_items.withColumn("problem", problem)
    )

    changes = valid_items.groupBy(*ITEM_NAME_KEY).agg(
        coalesce(F.max("item_id"), new_item_id()).alias("item_id"),
        F.max("item_path").alias("source_path"),
        min_by(target_folder(start_path), "item_path").alias("target_folder"),
        lit(None).cast("string").alias("folder_id"),
    )
    packed = select_item_files(files, start_path).groupBy(*ITEM_FOLDER_KEY)
    packed = packed.agg(collect_packed_files(should_pack()).alias("definition_files"))
    packed = packed.withColumnRenamed("item_path", "source_path")
    upserted = store.upsert(
        changes, lambda df: df.join(packed, ["workspace_id", "source_path"])
    )
    summary_columns = "existing_id", "item_id", "outcome", "source_path", "file_count"
    return upserted.select(*ITEM_NAME_KEY, *summary_columns)
