"""Name-keyed workspace and item configuration for deployment scripts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnotnull, lit, struct, when

from estatebook import item_types
from estatebook.catalog.items import (
    ITEM_NAME_KEY,
    LIST_ORDER,
    get_user_created_models,
    exclude_staging_items,
)
from estatebook.operators.joins import lookup
from estatebook.operators.nesting import to_json_fragments
from estatebook.operators.ranking import last_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# Item types included in the config as listed. Semantic models are included only if user-created.
CONFIGURED_TYPES = ("DataPipeline", "Dataflow", "Environment", "Notebook", "Report")


def _null_to_empty(column: str) -> Column:
    return coalesce(column, lit(""))


def build_config_entries(items: DataFrame, *extra_columns: Column) -> DataFrame:
    """Build one entry per workspace, type and name, keeping the last listed duplicate."""
    entries = items.select(
        *ITEM_NAME_KEY,
        "item_id",
        "description",
        _null_to_empty("folder_id").alias("folder_id"),
        *extra_columns,
        "list_pos",
    )
    return last_per_key(entries, ITEM_NAME_KEY, LIST_ORDER).drop("list_pos")


def get_role_assignments(assignments: DataFrame) -> DataFrame:
    """Return distinct workspace role assignments with the fields for each principal kind."""

    def get_principal_field(kind: str, field: str) -> Column:
        value = when(
            col("principal.kind") == kind, _null_to_empty(f"principal.{field}")
        )
        return value.alias(field.rpartition(".")[2])

    roles = assignments.filter("scope_kind = 'workspace'").select(
        col("scope_id").alias("workspace_id"),
        col("principal_id").alias("user_uuid"),
        col("principal.kind").alias("user_type"),
        "role_name",
        _null_to_empty("principal.display_name").alias("display_name"),
        get_principal_field("Group", "group_details.group_type"),
        get_principal_field("Group", "group_details.email"),
        get_principal_field("User", "user_details.user_principal_name"),
        get_principal_field("ServicePrincipal", "service_principal_details.app_id"),
    )
    return roles.distinct()


def _publish_config(writer: Output, table: str, entries: DataFrame) -> DataFrame:
    """Publish one JSON line per entry, sorted by workspace, type and name, and return them."""
    return writer.publish_json(table, materialize(entries).sort(*ITEM_NAME_KEY))


def item_config(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each workspace's name-keyed configuration for items that have a definition.

    Publishes ``item_config`` as one JSON line per entry, sorted by workspace, type and name.
    """
    items = Estate(spark, source).catalog_items
    non_model_items = items.filter(col("item_type").isin(*CONFIGURED_TYPES))
    config_items = non_model_items.unionByName(
        get_user_created_models(items), allowMissingColumns=True
    )
    named_items = config_items.filter("display_name IS NOT NULL")
    return _publish_config(
        Output(spark, output), "item_config", build_config_entries(named_items)
    )


def storage_config(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each workspace's lakehouse and warehouse configuration, with connection details.

    Publishes ``storage_config`` as one JSON line per entry, sorted by workspace, type and name.
    """

    def get_property_for_type(item_type: str, field: str) -> Column:
        return when(col("item_type") == item_type, col(f"item_properties.{field}"))

    items = Estate(spark, source).catalog_items
    entries = build_config_entries(
        exclude_staging_items(
            items.filter(col("item_type").isin(*item_types.STORE_TYPES))
        ),
        get_property_for_type("Lakehouse", "sql_endpoint.connection_string").alias(
            "sql_endpoint_connection_string"
        ),
        get_property_for_type("Lakehouse", "sql_endpoint.endpoint_id").alias(
            "sql_endpoint_id"
        ),
        get_property_for_type("Warehouse", "connection_string").alias(
            "connection_string"
        ),
    )
    return _publish_config(Output(spark, output), "storage_config", entries)


def workspace_config(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Snapshot every workspace's settings and role assignments as configuration.

    Publishes ``workspace_config`` as one JSON document per workspace with its roles nested, and
    ``roles_of_unknown_workspaces``.
    """
    estate = Estate(spark, source)
    writer = Output(spark, output)
    workspaces = estate.workspaces.select(
        "workspace_id",
        col("display_name").alias("workspace_name"),
        _null_to_empty("description").alias("workspace_description"),
        _null_to_empty("capacity_id").alias("capacity_id"),
        _null_to_empty("capacity_region").alias("capacity_region"),
    ).distinct()
    roles = materialize(get_role_assignments(estate.role_assignments))
    unmatched_roles = lookup(roles, workspaces, "workspace_id", "left_anti")
    writer.publish("roles_of_unknown_workspaces", unmatched_roles)

    unmatched_workspaces = lookup(
        workspaces, roles.select("workspace_id").distinct(), "workspace_id", "anti"
    )
    joined = lookup(roles, workspaces, "workspace_id", "inner").unionByName(
        unmatched_workspaces, True
    )
    document = struct(*workspaces.columns, array().alias("roles"))
    role = when(isnotnull("user_uuid"), struct(*roles.columns[1:]))
    writer.publish_documents(
        "workspace_config", to_json_fragments(joined, "workspace_id", document, role)
    )
    return joined.select(*workspaces.columns, *roles.columns[1:])
