"""Compute settings of workspaces and environments, with pool names resolved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when

from estatebook.api.pages import get_latest_entries, get_latest_listing
from estatebook.api.responses import CALL_ORDER, get_successful_responses
from estatebook.functions import json
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key, last_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize

# Schema of a custom pool in the API's list response.
POOL_SCHEMA = """
    id string, name string, type string, nodeSize string,
    autoScale struct<enabled boolean, minNodeCount int, maxNodeCount int>,
    dynamicExecutorAllocation struct<enabled boolean, minExecutors int, maxExecutors int>
"""

_POOL_DETAIL_COLUMNS = ("pool_id", "node_size", "max_nodes")


def _extract_pool_fields(entry: Column) -> list[Column]:
    return [
        *json.get_strings(
            entry, pool_id="$.id", pool_name="$.name", node_size="$.nodeSize"
        ),
        json.get_integer(entry, "$.autoScale.maxNodeCount").alias("max_nodes"),
    ]


def get_custom_pools(responses: DataFrame) -> DataFrame:
    """Return the custom pools from each workspace's latest pool listing."""
    return get_latest_entries(responses, "pools", _extract_pool_fields)


def workspace_pools(spark: SparkSession, source: str) -> DataFrame:
    """List each workspace's custom pools as a flat table, keeping the API's field names."""
    return get_latest_listing(Estate(spark, source).api_responses, "pools", POOL_SCHEMA)


def compute_settings(spark: SparkSession, source: str) -> DataFrame:
    """Return each workspace's current compute settings, joined to its default pool's details."""
    responses = Estate(spark, source).api_responses
    setting_columns = {
        "default_pool_name": json.get_string("document", "$.pool.defaultPool.name"),
        "runtime_version": json.get_string("document", "$.environment.runtimeVersion"),
        "session_timeout_minutes": json.get_integer(
            "document", "$.job.sessionTimeoutInMinutes"
        ),
    }
    settings = get_successful_responses(responses, "compute_settings").withColumns(
        setting_columns
    )
    settings = last_per_key(settings, ["workspace_id"], CALL_ORDER)
    settings = materialize(settings.select("workspace_id", *setting_columns))

    default_pos = when(col("pool_name") == col("default_pool_name"), col("list_pos"))
    pools = (
        lookup(get_custom_pools(responses), settings, "workspace_id", "inner")
        .groupBy("workspace_id")
        .agg(
            count("*").cast("int").alias("pool_count"),
            min_by(struct(*_POOL_DETAIL_COLUMNS), default_pos).alias("default_pool"),
        )
    )
    return settings.join(pools, "workspace_id", "left").selectExpr(
        *settings.columns, "zeroifnull(pool_count) AS pool_count", "default_pool.*"
    )


def environment_compute(spark: SparkSession, source: str) -> DataFrame:
    """Return the current pool and node size for each environment.

    Pool details are null if the pool name matches none of the workspace's custom pools.
    """
    responses = Estate(spark, source).api_responses
    setting_columns = {
        "pool_name": json.get_string("document", "$.instancePool.name"),
        "cores": json.get_integer("document", "$.driverCores"),
        "memory": json.get_string("document", "$.driverMemory"),
    }
    settings = get_successful_responses(
        responses.filter("item_id IS NOT NULL"), "environment_compute"
    )
    settings = last_per_key(
        settings.withColumns(setting_columns), ["item_id"], CALL_ORDER
    )
    join_keys = ["workspace_id", "pool_name"]
    pools = first_per_key(get_custom_pools(responses), join_keys, ["list_pos"])
    return lookup(
        settings, pools.select(*join_keys, *_POOL_DETAIL_COLUMNS), join_keys
    ).select(
        col("item_id").alias("environment_id"),
        "workspace_id",
        *setting_columns,
        *_POOL_DETAIL_COLUMNS
    )
