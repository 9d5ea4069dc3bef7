"""Revoke obsolete role assignments while keeping each scope's last administrators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.operators.joins import lookup
from estatebook.plans.copies import ASSIGNMENT_KEY, open_assignments_copy
from estatebook.plans.roles import WORKSPACE_ROLES_SPEC, parse_desired_roles
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# Principals of this kind never appear in the directory.
UNLISTED_KIND = "ServicePrincipalProfile"

_IS_ADMINISTRATOR = "role_name = IF(scope_kind = 'connection', 'Owner', 'Admin')"


def validate_role_files(files: DataFrame, desired_roles: DataFrame) -> DataFrame:
    """Return each workspace's roles file, with a ``problem`` if it cannot be trusted as complete."""
    error_summary = desired_roles.groupBy("workspace_id").agg(
        F.max("problem").alias("unread"),
        count_if(col("flaw") == "invalid").alias("invalid"),
    )
    problem = (
        when(isnotnull("unread"), col("unread"))
        .when(isnull("invalid"), "no_entries")
        .when(col("invalid") > 0, "invalid_entry")
    )
    joined = files.select("workspace_id", "file_path").join(
        error_summary, "workspace_id", "left"
    )
    return joined.select("workspace_id", "file_path", problem.alias("problem"))


def with_revocation_reasons(
    assignments: DataFrame,
    objects: DataFrame,
    allowlist: DataFrame,
    principals: Sequence[str] = (),
) -> DataFrame:
    """Add a revocation ``reason`` to each assignment, or null if it should be retained.

    ``allowlist`` holds the ``(scope_id, principal_id)`` pairs of workspaces with a valid roles file.
    """
    directory = objects.selectExpr(
        "object_id AS principal_id", "true AS in_directory"
    ).distinct()
    governed_scopes = allowlist.selectExpr(
        "scope_id", "'workspace' AS scope_kind", "true AS is_governed"
    )
    has_left_directory = isnull("in_directory") & ~col("principal.kind").eqNullSafe(
        UNLISTED_KIND
    )
    reason = (
        when(has_left_directory, "left_directory")
        .when(col("is_governed") & isnull("is_listed"), "not_listed")
        .when(col("principal_id").isin(list(principals)), "requested")
    )
    allowed_keys = allowlist.distinct().withColumn("is_listed", lit(True))
    enriched = assignments.join(allowed_keys, ASSIGNMENT_KEY, "left")
    enriched = lookup(enriched, governed_scopes.distinct(), ["scope_id", "scope_kind"])
    return lookup(enriched, directory, "principal_id").select(
        *ASSIGNMENT_KEY, "scope_kind", "role_name", reason.alias("reason")
    )


def plan_revocations(assignments: DataFrame) -> DataFrame:
    """Mark assignments that have a reason as ``revoke``, or ``hold`` for the last administrators."""
    admins_by_scope = assignments.filter(_IS_ADMINISTRATOR).groupBy("scope_id")
    counts = count("*").alias("present"), count_if(isnull("reason")).alias("staying")
    candidates = lookup(
        assignments.filter("reason IS NOT NULL"),
        admins_by_scope.agg(*counts),
        "scope_id",
    )
    return candidates.selectExpr(
        *assignments.columns,
        f"IF({_IS_ADMINISTRATOR} AND staying = 0, 'hold', 'revoke') AS action",
        "coalesce(nullif(staying, 0), present, 0) AS administrators_left",
    )


def access_revocation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    principals: Sequence[str] = (),
) -> DataFrame:
    """Revoke roles from principals that left the directory or are no longer listed in a checkout.

    ``principals`` lists additional principal ids to remove from every scope. A missing, empty or
    invalid roles file causes no revocations, and a scope never loses its last administrators.
    Publishes ``revocations`` with held assignments flagged, and ``role_files`` with unusable files
    quarantined. Maintains the working copy of ``role_assignments``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(estate, checkout, file_path=WORKSPACE_ROLES_SPEC.path)
    desired_roles = materialize(parse_desired_roles(files, WORKSPACE_ROLES_SPEC))
    valid_files = out.publish_valid(
        "role_files", validate_role_files(files, desired_roles)
    )
    allowlist = desired_roles.join(valid_files, "workspace_id")[
        "workspace_id", "user_uuid"
    ].toDF(*ASSIGNMENT_KEY)

    working_copy = open_assignments_copy(estate, out)
    assignments = materialize(
        with_revocation_reasons(
            working_copy.landed, estate.tenant_objects, allowlist, principals
        )
    )
    plan = out.publish(
        "revocations", plan_revocations(assignments), col("action") == "hold"
    )
    # Upserting a held assignment cancels any earlier revocation that has not landed yet.
    retained = working_copy.landed.join(
        plan.filter("action = 'hold'"), ASSIGNMENT_KEY, "left_semi"
    )
    working_copy.save(retained, deletions=plan.filter("action = 'revoke'"))
    return plan
