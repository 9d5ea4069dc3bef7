"""Build and audit the lineage graph of dependencies between items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    create_map,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    transform,
    when,
)

from estatebook.catalog.names import get_release_stages
from estatebook.catalog.shortcuts import INTERNAL_TARGET
from estatebook.definitions.main_files import select_case, extract_from_deployed_items
from estatebook.functions import json
from estatebook.functions.evaluation import let
from estatebook.operators.joins import lookup, filter_pairs_sharing_group
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.templates import copy_activities, dataflows, models, reports

LINK_KEY = ["upstream_id", "downstream_id", "link_kind"]


def _extract_report_model(text: Column) -> Column:
    return let(
        json.parse_object(text),
        lambda binding: when(
            binding.isNotNull(), array(reports.connected_model_id(binding))
        ),
    )


def _extract_model_source(text: Column) -> Column:
    matches = F.filter(
        models.values(text), lambda entry: entry["name"] == models.DATABASE_PARAMETER
    )
    return matches["value"]


def _extract_copy_sinks(text: Column) -> Column:
    return copy_activities.field_values(text, "sink_artifact_id")


def _extract_dataflow_sinks(text: Column) -> Column:
    id_fields = ("lakehouse_id", "warehouse_id", "semantic_model_id")
    return let(
        dataflows.destinations(text),
        lambda sinks: concat(*(sinks[f] for f in id_fields)),
    )


# Maps each item type to its link kind and a function that extracts linked IDs from its main file.
_LINK_EXTRACTORS = {
    reports.ITEM_TYPE: ("report_model", _extract_report_model),
    models.ITEM_TYPE: ("model_source", _extract_model_source),
    copy_activities.ITEM_TYPE: ("copy_sink", _extract_copy_sinks),
    dataflows.ITEM_TYPE: ("dataflow_sink", _extract_dataflow_sinks),
}

# Link kinds where the referenced item is upstream of the item that declares the link.
_INBOUND_KINDS = ("report_model", "model_source", "shortcut")


def extract_definition_links(
    items: DataFrame, definitions: DataFrame, *item_types: str
) -> DataFrame:
    """Extract links from the main files of the given item types (default: all supported types).

    ``item_id`` is the item that declares the link. A file that cannot be parsed produces one row
    with ``problem`` set instead.
    """
    extractors = {
        item_type: _LINK_EXTRACTORS[item_type]
        for item_type in item_types or _LINK_EXTRACTORS
    }
    extracted = extract_from_deployed_items(
        items, definitions, {t: fn for t, (_, fn) in extractors.items()}
    )
    kind = select_case(
        col("item_type"), {t: kind for t, (kind, _) in extractors.items()}
    )
    other_id = explode_outer(
        array_distinct(transform("found", lambda linked_id: lower(linked_id)))
    )
    return _orient_links(
        extracted.select(
            "item_id", kind.alias("link_kind"), other_id.alias("other_id"), "problem"
        )
    )


def extract_catalog_links(items: DataFrame) -> DataFrame:
    """Extract lakehouse SQL endpoint and internal shortcut links from the catalog."""
    internal_shortcuts = F.filter(
        "shortcuts", lambda shortcut: shortcut["target_type"] == INTERNAL_TARGET
    )
    ids_by_kind = create_map(
        lit("endpoint"),
        array("item_properties.sql_endpoint.endpoint_id"),
        lit("shortcut"),
        internal_shortcuts["target_item_id"],
    )
    return _orient_links(
        items.filter("item_type = 'Lakehouse'")
        .select("item_id", explode(ids_by_kind).alias("link_kind", "others"))
        .selectExpr(
            "item_id",
            "link_kind",
            "explode(others) AS other_id",
            "string(NULL) AS problem",
        )
        .distinct()
    )


def build_all_links(items: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return one row per valid link, materialized for graph traversal."""
    links = extract_definition_links(items, definitions).union(
        extract_catalog_links(items)
    )
    return materialize(links.filter("problem IS NULL").select(*LINK_KEY))


def with_workspaces(links: DataFrame, items: DataFrame) -> DataFrame:
    """Add upstream and downstream workspace IDs, null for items missing from the catalog."""
    item_workspaces = items.select("item_id", "workspace_id").distinct()
    for side in ("upstream", "downstream"):
        links = lookup(
            links,
            item_workspaces.toDF(f"{side}_id", f"{side}_workspace_id"),
            f"{side}_id",
        )
    return links


def audit_links(links: DataFrame, items: DataFrame, objects: DataFrame) -> DataFrame:
    """Return links that reference a deleted item or connect two stages of one release chain."""
    workspace_cols = ["upstream_workspace_id", "downstream_workspace_id"]
    is_missing = isnull(workspace_cols[0]) | isnull(workspace_cols[1])
    is_cross_workspace = col(workspace_cols[0]) != col(workspace_cols[1])
    candidates = materialize(
        with_workspaces(links, items).filter(is_missing | is_cross_workspace)
    )

    stages = get_release_stages(objects).select("stage_workspace_id", "chain_id")
    cross_stage_pairs = filter_pairs_sharing_group(
        candidates.select(*workspace_cols).distinct(), stages.toDF("member", "group")
    )
    return (
        lookup(
            candidates,
            cross_stage_pairs.withColumn("finding", lit("crosses_stages")),
            workspace_cols,
        )
        .filter(is_missing | isnotnull("finding"))
        .fillna({"finding": "missing_item"})
    )


def _orient_links(links: DataFrame) -> DataFrame:
    item_id = col("item_id")
    other_id = col("other_id")
    is_inbound = col("link_kind").isin(*_INBOUND_KINDS)
    is_valid = (item_id != "") & (other_id != "") & (item_id != other_id)
    return links.filter(is_valid | isnotnull("problem")).select(
        when(is_inbound, other_id).otherwise(item_id).alias("upstream_id"),
        when(is_inbound, item_id).otherwise(other_id).alias("downstream_id"),
        "link_kind",
        "item_id",
        "problem",
    )


def item_dependencies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the lineage graph from bindings, sources, sinks, endpoints and shortcuts.

    Publishes ``item_dependencies``; items whose main file cannot be parsed are quarantined.
    """
    estate = Estate(spark, source)
    items = estate.catalog_items
    links = extract_definition_links(items, estate.item_definitions).union(
        extract_catalog_links(items)
    )
    return (
        Output(spark, output)
        .publish_valid("item_dependencies", links)
        .select(*LINK_KEY)
    )


def dependency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find lineage links that point at deleted items or cross between stages of a release chain."""
    estate = Estate(spark, source)
    items = estate.catalog_items
    return audit_links(
        build_all_links(items, estate.item_definitions), items, estate.tenant_objects
    )
