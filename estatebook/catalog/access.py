"""Role assignments and per-principal access summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
    zeroifnull,
)

from estatebook.operators.joins import lookup
from estatebook.operators.nesting import flatten
from estatebook.sources.estate import Estate

# Workspace roles, ordered from most to least privileged.
WORKSPACE_ROLES = ("Admin", "Member", "Contributor", "Viewer")


def summarize_principal_access(
    assignments: DataFrame, workspaces: DataFrame, items: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return one row per principal with a role on a known workspace. Groups are not expanded."""
    is_admin = col("role_name") == "Admin"
    roles = (
        assignments.filter("scope_kind = 'workspace'")
        .selectExpr("scope_id AS workspace_id", "principal_id", "role_name")
        .distinct()
    )
    admin_counts = roles.groupBy("workspace_id").agg(count_if(is_admin).alias("admins"))
    item_counts = items.groupBy("workspace_id").agg(
        count_distinct("item_id").alias("items")
    )
    workspace_stats = admin_counts.join(workspaces, "workspace_id", "left_semi").join(
        item_counts, "workspace_id", "left"
    )

    assigned_roles = [
        when(bool_or(col("role_name") == role), role) for role in WORKSPACE_ROLES
    ]
    principals = (
        lookup(roles, workspace_stats, "workspace_id", "inner")
        .groupBy("principal_id")
        .agg(
            coalesce(*assigned_roles).alias("highest_role"),
            count("*").alias("workspace_count"),
            count_if(is_admin).alias("admin_count"),
            count_if(is_admin & (col("admins") == 1)).alias("sole_admin_count"),
            zeroifnull(F.sum("items")).alias("reachable_items"),
        )
    )
    directory = objects.selectExpr(
        "object_id AS principal_id", "true AS in_directory"
    ).distinct()
    return principals.join(directory, "principal_id", "left").fillna(
        {"in_directory": False}
    )


def flatten_role_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the role assignments for workspaces, connections, domains and release chains."""
    return flatten(Estate(spark, source).role_assignments)


def access_review(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each principal's access and count the workspaces where they are the sole admin."""
    estate = Estate(spark, source)
    return summarize_principal_access(
        estate.role_assignments,
        estate.workspaces,
        estate.catalog_items,
        estate.tenant_objects,
    )
