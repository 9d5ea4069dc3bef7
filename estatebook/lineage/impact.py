"""Lineage graph analysis: downstream impact, refresh order and connected workspaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
)

from estatebook.lineage.links import build_all_links, with_workspaces
from estatebook.operators.graph import components
from estatebook.operators.joins import lookup
from estatebook.operators.layering import compute_layers
from estatebook.operators.reach import summarize_reachability
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize


def _to_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("upstream_id AS source", "downstream_id AS target")


def _get_item_types(items: DataFrame) -> DataFrame:
    return items.select("item_id", "item_type").distinct()


def compute_downstream_impact(links: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize downstream reachability for each catalog item that has dependents."""
    labels = items.selectExpr(
        "item_id AS node", "item_type = 'Report' AS marked", "workspace_id AS group"
    )
    reachability = summarize_reachability(
        _to_edges(links), labels.distinct()
    ).selectExpr(
        "origin AS item_id",
        "nodes AS reached_ids",
        "marked_nodes AS reached_reports",
        "groups AS reached_workspaces",
        "max_hops",
    )
    return _get_item_types(items).join(reachability, "item_id")


def assign_waves(links: DataFrame, items: DataFrame) -> DataFrame:
    """Assign a refresh wave to each linked ID; IDs in or downstream of a cycle are ``blocked``."""
    upstream_counts = links.groupBy(col("downstream_id").alias("item_id")).agg(
        count_distinct("upstream_id").alias("feeders")
    )
    target_workspaces = items.selectExpr("item_id AS target", "workspace_id").distinct()
    edges = lookup(_to_edges(links), target_workspaces, "target")
    return (
        compute_layers(
            edges.withColumn("home", coalesce("workspace_id", "target")), "home"
        )
        .toDF("item_id", "wave")
        .join(upstream_counts, "item_id", "left")
        .join(_get_item_types(items), "item_id", "left")
        .selectExpr(
            "item_id",
            "item_type",
            "wave",
            "wave IS NULL AS blocked",
            "coalesce(feeders, 0) AS upstream_count",
        )
    )


def group_connected_workspaces(
    links: DataFrame, items: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Assign each workspace to its connected component, treating links as undirected."""
    workspace_ids = workspaces.select("workspace_id").distinct()
    endpoint_columns = ("upstream_workspace_id", "downstream_workspace_id")
    edges = materialize(
        with_workspaces(
            links, lookup(items, workspace_ids, "workspace_id", "left_semi")
        )
        .filter(" != ".join(endpoint_columns))
        .select(
            least(*endpoint_columns).alias("source"),
            greatest(*endpoint_columns).alias("target"),
        )
        .distinct()
    )
    endpoints = edges.select(explode(array("source", "target")).alias("workspace_id"))
    degrees = endpoints.groupBy("workspace_id").agg(count("*").alias("neighbours"))

    members = workspace_ids.join(
        components(edges).toDF("workspace_id", "lowest"), "workspace_id", "left"
    )
    members = members.select(
        "workspace_id", coalesce("lowest", "workspace_id").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    grouped = lookup(members, group_sizes, "group_id").join(
        degrees, "workspace_id", "left"
    )
    return grouped.fillna({"neighbours": 0})


def downstream_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the items, reports and workspaces that a change to each item would affect."""
    estate = Estate(spark, source)
    items = estate.catalog_items
    return compute_downstream_impact(
        build_all_links(items, estate.item_definitions), items
    )


def refresh_waves(spark: SparkSession, source: str) -> DataFrame:
    """Topologically sort linked items into waves, placing each after its upstream dependencies."""
    estate = Estate(spark, source)
    items = estate.catalog_items
    return assign_waves(build_all_links(items, estate.item_definitions), items)


def workspace_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group interdependent workspaces, which must be moved or restored together."""
    estate = Estate(spark, source)
    items = estate.catalog_items
    return group_connected_workspaces(
        build_all_links(items, estate.item_definitions), items, estate.workspaces
    )
