"""Item counts and definition sizes for the tenant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from estatebook.catalog.items import deduplicate_items
from estatebook.definitions.unpack import keep_size, total, with_current_files
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate


def compute_scope_totals(
    workspaces: DataFrame,
    tenant_objects: DataFrame,
    items: DataFrame,
    definitions: DataFrame,
) -> DataFrame:
    """Aggregate item counts and bytes by type for the tenant, each capacity and each domain.

    Subdomains roll up to their parent, and an unknown scope id is an empty string. Items are
    pre-aggregated per workspace, so only those totals are replicated across the three scopes.
    """
    workspace_totals = (
        with_current_files(deduplicate_items(items), definitions, keep_size)
        .groupBy("workspace_id", "item_type")
        .agg(
            count("*").alias("items"),
            F.sum(total(col("files.size_bytes"))).alias("bytes"),
        )
    )
    domains = tenant_objects.filter("kind = 'domain'").selectExpr(
        "object_id AS domain_id", "parent_id"
    )
    workspace_scopes = workspaces.select(
        "workspace_id", "capacity_id", "domain_id"
    ).distinct()
    workspace_scopes = lookup(workspace_scopes, domains.distinct(), "domain_id")
    totals_with_scopes = workspace_totals.join(workspace_scopes, "workspace_id", "left")

    scopes = expr("""stack(3,
            'tenant', '',
            'capacity', coalesce(capacity_id, ''),
            'domain', coalesce(parent_id, domain_id, ''))""")
    scope_key = ["scope_kind", "scope_id"]
    totals = (
        totals_with_scopes.select(
            "item_type", "items", "bytes", scopes.alias(*scope_key)
        )
        .groupBy(*scope_key, "item_type")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("workspace_count"),
            F.sum("bytes").alias("definition_bytes"),
        )
    )
    scope_names = tenant_objects.filter(
        "kind IN ('tenant', 'capacity', 'domain')"
    ).selectExpr(
        "kind AS scope_kind", "object_id AS scope_id", "display_name AS scope_name"
    )
    return totals.join(scope_names.distinct(), scope_key, "left").select(
        *scope_key,
        "item_type",
        "scope_name",
        "item_count",
        "workspace_count",
        "definition_bytes"
    )


def estate_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Report item counts and definition bytes by type, per capacity, per domain and overall."""
    estate = Estate(spark, source)
    return compute_scope_totals(
        estate.workspaces,
        estate.tenant_objects,
        estate.catalog_items,
        estate.item_definitions,
    )
