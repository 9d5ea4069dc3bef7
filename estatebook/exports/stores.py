"""Export lakehouses and warehouses. They have no definition, so their files are generated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    inline,
    isnotnull,
    json_array_length,
    lit,
    parse_json,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from estatebook.catalog.folders import folder_tree
from estatebook.catalog.items import LIST_ORDER, with_item_paths, exclude_staging_items
from estatebook.catalog.shortcuts import build_portable_shortcuts
from estatebook.definitions.checkouts import ITEM_FOLDER_KEY
from estatebook.definitions.main_files import FILE_KEY
from estatebook.exports.publishing import publish_files
from estatebook.functions import json, paths
from estatebook.functions.evaluation import evaluate_once
from estatebook.functions.identifiers import ZERO_UUID
from estatebook.functions.text import escape_xml
from estatebook.operators.ranking import last_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

# Static content for the generated files.
PLATFORM_SCHEMA = "https://schemas.bi.example/platform/2.0.0/schema.json"
PLATFORM_VERSION = "2.0"
DEFAULT_MODEL_NOTE = "Has default semantic model"
MODEL_STUB = '{"compatibilityLevel": 1604, "model": {"culture": "en-US"}}'
PROJECT_STUB = """\
<Project DefaultTargets="Build">
  <PropertyGroup>
    <Name>%s</Name>
  </PropertyGroup>
</Project>
"""

_PLATFORM_FILE = ".platform"
_SHORTCUTS_FILE = "shortcuts.metadata.json"


def render_platform_file() -> Column:
    """Render the ``.platform`` file for a catalog row."""
    metadata = expr(
        "struct(item_type AS type, display_name AS displayName, description)"
    )
    config = struct(
        lit(PLATFORM_VERSION).alias("version"), lit(ZERO_UUID).alias("logicalId")
    )
    document = struct(
        lit(PLATFORM_SCHEMA).alias("$schema"),
        metadata.alias("metadata"),
        config.alias("config"),
    )
    return json.dump(document, pretty=True)


def build_lakehouse_files(items: DataFrame, folder_hierarchy: DataFrame) -> DataFrame:
    """Build the three files for each exported lakehouse."""
    shortcuts = build_portable_shortcuts(items)
    shortcut_struct = struct(*shortcuts.columns)
    shortcuts_by_item = shortcuts.groupBy(col("lakehouse_id").alias("item_id")).agg(
        json.dump(sort_array(collect_list(shortcut_struct)), pretty=True).alias(
            "shortcuts_text"
        )
    )
    return _to_file_rows(
        _get_exportable_stores(items, "Lakehouse", folder_hierarchy).join(
            shortcuts_by_item, "item_id", "left"
        ),
        (lit(_PLATFORM_FILE), render_platform_file()),
        (lit("metadata.json"), lit("{}")),
        (lit(_SHORTCUTS_FILE), coalesce("shortcuts_text", lit("null"))),
    )


def build_warehouse_files(items: DataFrame, folder_hierarchy: DataFrame) -> DataFrame:
    """Build the four files for each exported warehouse."""
    name = col("display_name")
    return _to_file_rows(
        _get_exportable_stores(items, "Warehouse", folder_hierarchy),
        (lit(_PLATFORM_FILE), render_platform_file()),
        (lit("DefaultSemanticModel.txt"), lit(DEFAULT_MODEL_NOTE)),
        (concat(name, lit(".sqlproj")), format_string(PROJECT_STUB, escape_xml(name))),
        (lit("xmla.json"), lit(MODEL_STUB)),
    )


def _get_exportable_stores(
    items: DataFrame, item_type: str, folder_hierarchy: DataFrame
) -> DataFrame:
    """Return named, non-staging stores, deduplicated by path to keep the last one listed."""
    stores = items.filter((col("item_type") == item_type) & isnotnull("display_name"))
    return last_per_key(
        with_item_paths(exclude_staging_items(stores), folder_hierarchy),
        ITEM_FOLDER_KEY,
        LIST_ORDER,
    )


def _to_file_rows(stores: DataFrame, *files: tuple[Column, Column]) -> DataFrame:
    file_structs = [
        struct(name.alias("file_name"), text.alias("text")) for name, text in files
    ]
    return stores.select(
        *ITEM_FOLDER_KEY, "item_id", inline(array(*file_structs))
    ).select(
        *ITEM_FOLDER_KEY,
        "item_id",
        "file_name",
        paths.join("item_path", "file_name").alias("file_path"),
        col("text").cast("binary").alias("file_bytes"),
        when(~paths.is_safe(col("item_path")), "unsafe_name").alias("problem"),
    )


def _get_file_text(file_name: str) -> Column:
    return when(col("file_name") == file_name, col("file_bytes").cast("string"))


def export_lakehouses(
    spark: SparkSession, source: str, output: str | None = None, tree: str | None = None
) -> DataFrame:
    """Export every non-staging lakehouse as a folder of descriptor files, with its shortcuts.

    Publishes ``exported_lakehouses``. Returns one summary row per exported folder.
    """
    estate = Estate(spark, source)
    files = build_lakehouse_files(estate.catalog_items, folder_tree(estate.folders))
    published = publish_files(Output(spark, output), "exported_lakehouses", files, tree)
    folders = (
        published.filter("problem IS NULL")
        .groupBy(*ITEM_FOLDER_KEY, "item_id")
        .agg(
            array_join(sort_array(collect_list("file_name")), ",").alias("file_names"),
            F.max(_get_file_text(_PLATFORM_FILE)).alias("platform"),
            F.max(json_array_length(_get_file_text(_SHORTCUTS_FILE))).alias(
                "shortcut_count"
            ),
        )
    )
    return folders.withColumn("platform", evaluate_once(parse_json("platform"))).select(
        *ITEM_FOLDER_KEY,
        "item_id",
        "file_names",
        *json.get_strings(
            "platform",
            platform_type="$.metadata.type",
            platform_name="$.metadata.displayName",
            platform_description="$.metadata.description",
            platform_version="$.config.version",
            logical_id="$.config.logicalId",
        ),
        zeroifnull("shortcut_count").alias("shortcut_count"),
    )


def export_warehouses(
    spark: SparkSession, source: str, output: str | None = None, tree: str | None = None
) -> DataFrame:
    """Export every non-staging warehouse as a folder of descriptor and project files.

    Publishes ``exported_warehouses``. Returns one row per exported file, with its stored content.
    """
    estate = Estate(spark, source)
    files = build_warehouse_files(estate.catalog_items, folder_tree(estate.folders))
    published = publish_files(Output(spark, output), "exported_warehouses", files, tree)
    platform = evaluate_once(parse_json(_get_file_text(_PLATFORM_FILE)))
    metadata_columns = json.get_strings(
        "platform",
        platform_name="$.metadata.displayName",
        platform_description="$.metadata.description",
    )
    return (
        published.filter("problem IS NULL")
        .withColumn("platform", platform)
        .select(
            *FILE_KEY,
            "item_id",
            *metadata_columns,
            col("file_bytes").cast("string").alias("file_text"),
        )
    )
