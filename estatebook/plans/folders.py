"""Plan the workspace folders that must exist before items can be created."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, posexplode, when

from estatebook.catalog.folders import folder_tree
from estatebook.definitions.checkouts import (
    START_PATH,
    read_checkout_files,
    select_item_files,
)
from estatebook.functions import paths
from estatebook.operators.ranking import first_per_key
from estatebook.sources.estate import Estate, filter_by_workspaces
from estatebook.sources.output import Output

# Item types for which a deployment creates folders.
FOLDERED_TYPES = (
    "SemanticModel",
    "Report",
    "Dataflow",
    "Lakehouse",
    "Warehouse",
    "Notebook",
    "DataPipeline",
)

FOLDER_PATH_KEY = ["workspace_id", "folder_path"]


def plan_folders(items: DataFrame, tree: DataFrame) -> DataFrame:
    """Mark each ancestor directory of an ``item_path`` as ``keep`` or ``create`` in its workspace.

    Folders are matched by full path, so the same name under a different parent is not a match.
    """
    ancestors = posexplode(paths.ancestors(col("item_path")))
    required = items.select("workspace_id", ancestors.alias("depth", "folder_path"))
    existing = first_per_key(tree, FOLDER_PATH_KEY, ["list_pos", "folder_id"])
    parent_path = paths.parent("folder_path")
    return (
        required.distinct()
        .join(existing.select(*FOLDER_PATH_KEY, "folder_id"), FOLDER_PATH_KEY, "left")
        .select(
            *FOLDER_PATH_KEY,
            paths.basename("folder_path").alias("folder_name"),
            "depth",
            parent_path.alias("parent_path"),
            when(col("depth") > 0, paths.basename(parent_path)).alias("parent_name"),
            "folder_id",
            when(isnull("folder_id"), "create").otherwise("keep").alias("action"),
        )
    )


def publish_new_folders(out: Output, plan: DataFrame) -> None:
    """Publish ``folders_to_create``, sorted so that parents come before their children."""
    out.publish(
        "folders_to_create",
        plan.filter("action = 'create'").sort("depth", *FOLDER_PATH_KEY),
    )


def deploy_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    start_path: str = START_PATH,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Determine which folders each checkout requires and which are missing from its workspace.

    Publishes ``folder_plan`` and ``folders_to_create``. ``workspaces`` filters by workspace id.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(estate, checkout, start_path, workspaces)
    items = select_item_files(files, start_path, FOLDERED_TYPES).withColumn(
        "item_path", paths.below("item_path", lit(start_path))
    )
    tree = folder_tree(filter_by_workspaces(estate.folders, workspaces))
    plan = out.publish("folder_plan", plan_folders(items, tree))
    publish_new_folders(out, plan)
    return plan
