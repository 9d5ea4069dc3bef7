"""Bind semantic models that read an external database to a gateway data source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    inline,
    isnull,
    lit,
    lower,
    map_from_arrays,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from estatebook.catalog.items import get_user_created_models
from estatebook.catalog.names import resolve_object_ids, resolve_workspace_ids
from estatebook.catalog.shortcuts import get_lakehouse_shortcuts
from estatebook.definitions.main_files import extract_from_deployed_items
from estatebook.functions import json
from estatebook.functions.evaluation import let
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.templates import copy_activities, models

# Model parameters that hold the database name, in order of precedence.
DATABASE_PARAMETERS = ("Database", models.DATABASE_PARAMETER)

_BINDING_COLUMNS = ["model_id", "workspace_id", "gateway_id", "connection_id"]
_READS_SCHEMA = "array<struct<connection_id: string, database_name: string>>"


def extract_database_reads(items: DataFrame, definitions: DataFrame) -> DataFrame:
    """Extract each model's ``database_name`` and each nested activity's database and connection."""

    def extract_model_reads(settings: Column) -> Column:
        parameters = map_from_arrays(settings["name"], settings["value"])
        database_names = (
            try_element_at(parameters, lit(name)) for name in DATABASE_PARAMETERS
        )
        return array(struct(lit(None), coalesce(*database_names))).cast(_READS_SCHEMA)

    def extract_activity_reads(text: Column) -> Column:
        fields = "source_connection", "source_database"
        activities = copy_activities.nested_activities(json.parse(text), *fields)
        return transform(
            activities, lambda activity: struct(*map(activity.getField, fields))
        ).cast(_READS_SCHEMA)

    extractors = {
        models.ITEM_TYPE: lambda text: let(models.values(text), extract_model_reads),
        copy_activities.ITEM_TYPE: extract_activity_reads,
    }
    extracted = extract_from_deployed_items(items, definitions, extractors)
    return extracted.select("item_id", "workspace_id", "item_type", inline("found"))


def get_gateway_sources(objects: DataFrame) -> DataFrame:
    """Return the connections of known gateways, with connection and gateway listing positions."""
    gateways = (
        objects.filter("kind = 'gateway'").select("object_id", "list_pos").distinct()
    )
    connections = objects.filter("kind = 'connection'").select(
        "object_id", "list_pos", "parent_id"
    )
    connections = connections.distinct().toDF(
        "connection_id", "connection_pos", "gateway_id"
    )
    return lookup(
        connections, gateways.toDF("gateway_id", "gateway_pos"), "gateway_id", "inner"
    )


def find_most_used_gateways(
    connection_usage: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return ``(workspace_id, gateway_id)`` with the gateway each workspace's items use most."""
    usage_counts = connection_usage.groupBy("workspace_id", "connection_id").count()
    totals = lookup(usage_counts, sources, "connection_id", "inner")
    totals = totals.groupBy("workspace_id", "gateway_pos", "gateway_id").sum("count")
    order_by = [desc("sum(count)"), "gateway_pos", "gateway_id"]
    return first_per_key(totals, ["workspace_id"], order_by).select(
        "workspace_id", "gateway_id"
    )


def plan_bindings(
    items: DataFrame, reads: DataFrame, gateways: DataFrame, sources: DataFrame
) -> DataFrame:
    """Pair each user-created model with its workspace's gateway and the first matching source on it.

    A source matches if any nested activity reads the model's database through it.
    """
    connection_databases = reads.select("connection_id", "database_name").distinct()
    join_key = ["gateway_id", "database_name"]
    candidate_sources = lookup(connection_databases, sources, "connection_id", "inner")
    candidate_sources = first_per_key(
        candidate_sources, join_key, ["connection_pos", "connection_id"]
    )
    model_reads = reads.filter(col("item_type") == models.ITEM_TYPE).select(
        "item_id", "database_name"
    )
    internal_stores = items.selectExpr(
        "item_id AS store_id", "true AS is_internal"
    ).distinct()

    user_models = get_user_created_models(items).join(model_reads, "item_id", "left")
    user_models = lookup(
        user_models.withColumn("store_id", lower("database_name")),
        internal_stores,
        "store_id",
    )
    outcome = (
        when(expr("nullif(database_name, '') IS NULL"), "no_database")
        .when(col("is_internal"), "internal")
        .when(isnull("gateway_id"), "no_gateway")
        .when(isnull("connection_id"), "no_match")
        .otherwise("bound")
    )
    return lookup(
        lookup(user_models, gateways, "workspace_id"), candidate_sources, join_key
    ).select(
        col("item_id").alias("model_id"),
        "workspace_id",
        "database_name",
        "gateway_id",
        when(outcome == "bound", col("connection_id")).alias("connection_id"),
        outcome.alias("outcome"),
    )


def model_gateway_binding(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    gateways: Mapping[str, str] | None = None,
    data_sources: Sequence[str] | None = None,
) -> DataFrame:
    """Bind every model that reads an external database to a matching data source on its gateway.

    ``gateways`` maps workspaces to gateways, both by name or id; unmapped workspaces default to the
    gateway their items use most. ``data_sources`` is an allowlist of data source ids. Publishes
    ``gateway_plan`` (models that cannot be bound flagged), ``gateway_bindings`` (all bindings) and
    ``gateway_requests`` (bindings that are new since the previous run).
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    items = estate.catalog_items
    sources = get_gateway_sources(estate.tenant_objects)
    reads = materialize(extract_database_reads(items, estate.item_definitions))
    usage_key = "workspace_id", "connection_id"
    assignments = find_most_used_gateways(
        reads[usage_key].union(get_lakehouse_shortcuts(items)[usage_key]), sources
    )
    if gateways:
        workspace_ids = resolve_workspace_ids(estate.workspaces, gateways)
        gateway_ids = resolve_object_ids(
            estate.tenant_objects, "gateway", gateways.values()
        )
        id_mapping = {
            workspace_ids[workspace]: gateway_ids[gateway]
            for workspace, gateway in gateways.items()
        }
        overrides = spark.createDataFrame(id_mapping.items(), assignments.schema)
        assignments = assignments.join(overrides, "workspace_id", "left_anti").union(
            overrides
        )
    if data_sources is not None:
        sources = sources.filter(col("connection_id").isin(list(data_sources)))

    is_unmatched = col("outcome").isin("no_gateway", "no_match")
    plan = out.publish(
        "gateway_plan", plan_bindings(items, reads, assignments, sources), is_unmatched
    )
    bindings = plan.filter("outcome = 'bound'")[_BINDING_COLUMNS]
    previous = out.read("gateway_bindings")
    new_bindings = (
        bindings
        if previous is None
        else bindings.join(previous, _BINDING_COLUMNS, "left_anti")
    )
    body_expr = "struct(gateway_id AS gatewayObjectId, array(connection_id) AS datasourceObjectIds)"
    out.publish(
        "gateway_requests", new_bindings.withColumn("body", to_json(expr(body_expr)))
    )
    out.publish("gateway_bindings", bindings)
    return plan
