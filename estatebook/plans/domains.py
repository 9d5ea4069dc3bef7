"""Sync subdomain roles and assign workspaces to domains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    when,
)

from estatebook.catalog.names import resolve_object_ids
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.plans.copies import open_workspaces_copy
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

# Domain roles, ordered from most to least privileged.
DOMAIN_ROLES = ("Admin", "Contributor")


def _role_rank(role_column: str) -> Column:
    return array_position(lit(list(DOMAIN_ROLES)), col(role_column))


def _select_domains(objects: DataFrame) -> DataFrame:
    domains = objects.filter("kind = 'domain'")
    return domains.selectExpr(
        "object_id AS domain_id", "parent_id", "list_pos"
    ).distinct()


def _select_domain_roles(assignments: DataFrame) -> DataFrame:
    roles = assignments.filter("scope_kind = 'domain'").filter(
        _role_rank("role_name") > 0
    )
    return roles.selectExpr(
        "scope_id AS domain_id", "principal_id", "role_name"
    ).distinct()


def find_roles_to_inherit(objects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Find parent domain role assignments that are missing or less privileged on a subdomain."""
    roles = _select_domain_roles(assignments)
    assignment_key = ["domain_id", "principal_id"]
    parent_roles = roles.toDF("parent_id", "principal_id", "wanted_role")
    return (
        lookup(parent_roles, _select_domains(objects), "parent_id", "inner")
        .join(roles.toDF(*assignment_key, "held_role"), assignment_key, "left")
        .filter(
            isnull("held_role") | (_role_rank("held_role") > _role_rank("wanted_role"))
        )
        .withColumn("action", when(isnull("held_role"), "add").otherwise("update"))
        .select(*assignment_key, "parent_id", "wanted_role", "held_role", "action")
    )


def infer_domains_by_admin(
    workspaces: DataFrame, objects: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the admins' most common primary domain, if any, per workspace with no known domain.

    A principal's primary domain is the one where they hold their most privileged role. Ties are
    broken by domain listing order.
    """
    domains = _select_domains(objects)
    tiebreakers = ["list_pos", "domain_id"]
    domain_roles = lookup(
        _select_domain_roles(assignments), domains, "domain_id", "inner"
    )
    primary_domains = first_per_key(
        domain_roles, ["principal_id"], [_role_rank("role_name"), *tiebreakers]
    )

    admins = assignments.filter("scope_kind = 'workspace' AND role_name = 'Admin'")
    admins = admins.selectExpr("scope_id AS workspace_id", "principal_id").distinct()
    admin_counts = (
        lookup(admins, primary_domains, "principal_id", "inner")
        .groupBy("workspace_id", *tiebreakers)
        .agg(count("*").alias("admin_count"))
    )
    top_domains = first_per_key(
        admin_counts, ["workspace_id"], [desc("admin_count"), *tiebreakers]
    )
    return (
        lookup(workspaces, domains, "domain_id", "left_anti")
        .selectExpr("workspace_id", "domain_id AS lost_domain_id")
        .distinct()
        .join(top_domains.drop("list_pos"), "workspace_id", "left")
        .fillna({"admin_count": 0})
    )


def find_most_common_domains(workspaces: DataFrame, objects: DataFrame) -> DataFrame:
    """Return ``(capacity_id, domain_id)`` with each capacity's most common workspace domain.

    Expects deduplicated ``workspaces``. Ties are broken by domain listing order.
    """
    workspace_counts = workspaces.groupBy("capacity_id", "domain_id").count()
    order_by = [desc("count"), "list_pos", "domain_id"]
    candidates = lookup(
        workspace_counts, _select_domains(objects), "domain_id", "inner"
    )
    return first_per_key(candidates, ["capacity_id"], order_by).select(
        "capacity_id", "domain_id"
    )


def resolve_domain_mapping(
    mapping: Mapping[str, Sequence[str]], objects: DataFrame
) -> DataFrame:
    """Build ``(capacity_id, domain_id)`` rows from a mapping of domain name or id to capacity ids.

    A capacity listed twice is assigned to the later domain. An unknown domain raises an error.
    """
    domain_ids = resolve_object_ids(objects, "domain", mapping)
    pairs = {
        capacity_id: domain_ids[domain]
        for domain in mapping
        for capacity_id in mapping[domain]
    }.items()
    return objects.sparkSession.createDataFrame(
        pairs, "capacity_id string, domain_id string"
    )


def plan_domains_by_capacity(
    workspaces: DataFrame, objects: DataFrame, capacity_domains: DataFrame
) -> DataFrame:
    """Add ``new_domain_id`` and ``action`` to each workspace based on its capacity's domain."""
    capacities = objects.filter("kind = 'capacity'").selectExpr(
        "object_id AS capacity_id"
    )
    valid_mappings = lookup(
        capacity_domains.toDF("capacity_id", "mapped_id"),
        capacities,
        "capacity_id",
        "left_semi",
    )
    action = (
        when(isnull("mapped_id"), "untouched")
        .when(isnull("domain_id"), "assign")
        .when(col("domain_id") == col("mapped_id"), "keep")
        .otherwise("override")
    )
    return lookup(workspaces, valid_mappings, "capacity_id").withColumns(
        {"new_domain_id": coalesce("mapped_id", "domain_id"), "action": action}
    )


def subdomain_role_sync(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Plan the roles to add or upgrade so that subdomains inherit their parent domain's roles.

    Publishes ``subdomain_roles``.
    """
    estate = Estate(spark, source)
    changes = find_roles_to_inherit(estate.tenant_objects, estate.role_assignments)
    return Output(spark, output).publish("subdomain_roles", changes)


def domain_assignment_plan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Propose a domain for every unassigned workspace, based on its admins.

    Publishes ``domain_assignments``, flagging workspaces with no proposed domain.
    """
    estate = Estate(spark, source)
    plan = infer_domains_by_admin(
        estate.workspaces, estate.tenant_objects, estate.role_assignments
    )
    return Output(spark, output).publish(
        "domain_assignments", plan, isnull("domain_id")
    )


def domain_assignment_by_capacity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    mapping: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Assign workspaces to domains by capacity and report any overridden assignments.

    ``mapping`` maps domain names or ids to capacity ids. By default, each capacity maps to the most
    common domain among its workspaces. Publishes ``capacity_domains`` and maintains a working copy
    of ``workspaces`` that retains the new assignments until they appear in a landed snapshot.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    working_copy = open_workspaces_copy(estate, out)
    workspaces = working_copy.rows
    objects = estate.tenant_objects
    if mapping is None:
        capacity_domains = find_most_common_domains(workspaces, objects)
    else:
        capacity_domains = resolve_domain_mapping(mapping, objects)
    plan = out.publish(
        "capacity_domains",
        plan_domains_by_capacity(workspaces, objects, capacity_domains),
    )
    updates = plan.filter("action IN ('assign', 'override')")
    working_copy.save(updates.withColumn("domain_id", col("new_domain_id")))
    return plan.selectExpr(
        "workspace_id",
        "capacity_id",
        "domain_id AS old_domain_id",
        "new_domain_id",
        "action",
    )
