"""Usage of connections to external data sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when

from estatebook.catalog.shortcuts import get_lakehouse_shortcuts
from estatebook.definitions.main_files import extract_from_deployed_items
from estatebook.sources.estate import Estate
from estatebook.templates import copy_activities

_COUNT_COLUMNS = ["shortcut_uses", "activity_uses", "item_count", "workspace_count"]


def _extract_source_connections(text: Column) -> Column:
    return copy_activities.field_values(text, "source_connection")


def find_connection_uses(items: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per shortcut or nested activity that uses a connection."""
    shortcut_uses = get_lakehouse_shortcuts(items).selectExpr(
        "connection_id",
        "lakehouse_id AS item_id",
        "workspace_id",
        "true AS is_shortcut",
    )
    extracted = extract_from_deployed_items(
        items, definitions, {copy_activities.ITEM_TYPE: _extract_source_connections}
    )
    activity_uses = extracted.selectExpr(
        "explode(found)", "item_id", "workspace_id", "false"
    )
    return shortcut_uses.union(activity_uses).filter("connection_id IS NOT NULL")


def summarize_connection_usage(uses: DataFrame, tenant_objects: DataFrame) -> DataFrame:
    """Classify each referenced or listed connection as ``used``, ``unused`` or ``missing``."""
    usage_counts = uses.groupBy("connection_id").agg(
        count_if("is_shortcut").alias("shortcut_uses"),
        count_if(~col("is_shortcut")).alias("activity_uses"),
        count_distinct("item_id").alias("item_count"),
        count_distinct("workspace_id").alias("workspace_count"),
    )
    connections = tenant_objects.filter("kind = 'connection'").selectExpr(
        "object_id AS connection_id",
        "display_name AS connection_name",
        "parent_id AS gateway_id",
        "true AS is_listed",
    )
    state = (
        when(isnull("is_listed"), "missing")
        .when(col("item_count") == 0, "unused")
        .otherwise("used")
    )
    joined = (
        connections.distinct()
        .join(usage_counts, "connection_id", "full")
        .fillna(0, _COUNT_COLUMNS)
    )
    return joined.withColumn("usage_state", state).drop("is_listed")


def connection_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report usage per connection, including unused and deleted ones, to assess planned changes."""
    estate = Estate(spark, source)
    uses = find_connection_uses(estate.catalog_items, estate.item_definitions)
    return summarize_connection_usage(uses, estate.tenant_objects)
