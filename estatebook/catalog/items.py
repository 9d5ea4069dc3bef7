"""Item catalog: path resolution, deduplication and filtering of system-generated items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat, lit, lower

from estatebook import item_types
from estatebook.catalog.folders import FOLDER_KEY, folder_tree
from estatebook.functions import paths
from estatebook.operators.joins import lookup, exclude_rows_with_words
from estatebook.operators.ranking import first_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# The natural key that scripts use to identify an item, and the tie-breaker for duplicate names.
ITEM_NAME_KEY = ["workspace_id", "item_type", "display_name"]
LIST_ORDER = ["list_pos", "item_id"]

# The service includes this keyword in the names of its internal stores and models.
STAGING_KEYWORD = "staging"


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate items by ``item_id``."""
    return first_per_key(items, ["item_id"], ["item_id"])


def deduplicate_by_name(items: DataFrame) -> DataFrame:
    """Keep the first listed item per workspace, type and name, dropping unnamed items."""
    return first_per_key(
        items.filter("display_name IS NOT NULL"), ITEM_NAME_KEY, LIST_ORDER
    )


def exclude_staging_items(items: DataFrame) -> DataFrame:
    """Drop items whose name contains the staging keyword (case-insensitive); keep unnamed items."""
    return items.filter(
        ~col("display_name").rlike(f"(?i){STAGING_KEYWORD}").eqNullSafe(True)
    )


def get_user_created_models(items: DataFrame) -> DataFrame:
    """Return deduplicated user-created semantic models.

    The service creates a default model for every store, named after that store. A model is
    therefore excluded if its name contains a store name from its workspace or the staging keyword.
    """
    models_and_stores = items.filter(
        col("item_type").isin("SemanticModel", *item_types.STORE_TYPES)
    )
    items = materialize(models_and_stores.drop("item_properties", "shortcuts"))
    models = exclude_staging_items(items.filter("item_type = 'SemanticModel'"))
    stores = items.filter(col("item_type").isin(*item_types.STORE_TYPES))
    user_models = exclude_rows_with_words(
        models.withColumn("lower_name", lower("display_name")),
        stores.select("workspace_id", lower("display_name").alias("word")),
        group="workspace_id",
        text="lower_name",
    )
    return deduplicate_items(user_models.drop("lower_name"))


def with_item_paths(items: DataFrame, tree: DataFrame) -> DataFrame:
    """Add ``folder_path``, ``directory`` and ``item_path``, given the result of `folder_tree`.

    ``item_path`` is ``[directory/]name.Type``, or null for an unnamed item. An item whose folder
    is unknown, or is in or below a cycle, is placed at the workspace root.
    """
    folders = tree.filter("folder_id != ''").select(
        *FOLDER_KEY, "folder_path", "directory"
    )
    item_path = paths.join("directory", concat("display_name", lit("."), "item_type"))
    return lookup(items, folders, FOLDER_KEY).withColumn("item_path", item_path)


def get_workspace_names(workspaces: DataFrame) -> DataFrame:
    """Return distinct ``(workspace_id, workspace_name)`` pairs."""
    return workspaces.selectExpr(
        "workspace_id", "display_name AS workspace_name"
    ).distinct()


def item_paths(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full folder path and source tree path of every item in the tenant."""
    estate = Estate(spark, source)
    items_with_paths = with_item_paths(
        deduplicate_items(estate.catalog_items), folder_tree(estate.folders)
    )
    return lookup(
        items_with_paths, get_workspace_names(estate.workspaces), "workspace_id"
    ).select(
        "item_id",
        "workspace_id",
        "workspace_name",
        "item_type",
        "folder_path",
        "item_path",
    )


def valid_semantic_models(spark: SparkSession, source: str) -> DataFrame:
    """List user-created semantic models, excluding staging and default models."""
    return get_user_created_models(Estate(spark, source).catalog_items).select(
        "item_id", "workspace_id", "display_name", "description", "folder_id"
    )


def catalog_records_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the item catalog as JSON records that round-trip losslessly.

    Publishes ``catalog_records`` as JSON lines; the result is read back from those files.
    """
    items = deduplicate_items(Estate(spark, source).catalog_items)
    records = Output(spark, output).publish_json("catalog_records", items)
    return records.withColumns(
        {
            "endpoint_id": col("item_properties.sql_endpoint.endpoint_id"),
            "shortcut_count": array_size("shortcuts"),
        }
    ).drop("item_properties", "shortcuts")
