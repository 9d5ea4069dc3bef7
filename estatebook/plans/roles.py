"""Grant the roles declared in checkouts. Role removal is handled by `revocation`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from estatebook.catalog.access import WORKSPACE_ROLES
from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import explode_with_problems
from estatebook.functions import json
from estatebook.functions.encoding import utf8_text
from estatebook.lineage.connections import find_connection_uses
from estatebook.operators.joins import lookup
from estatebook.plans.copies import ASSIGNMENT_KEY, open_assignments_copy
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize


class RolesFileSpec(NamedTuple):
    """Path and allowed values of a file at the checkout root that declares desired roles."""

    path: str
    scope_kind: str
    roles: tuple[str, ...]
    default_role: str


WORKSPACE_ROLES_SPEC = RolesFileSpec(
    "workspaces_roles.json", "workspace", WORKSPACE_ROLES, "Admin"
)
CONNECTION_ROLES_SPEC = RolesFileSpec(
    "connections_roles.json", "connection", ("Owner", "User", "UserWithReshare"), "User"
)
PRINCIPAL_TYPES = ("User", "Group", "ServicePrincipal", "ServicePrincipalProfile")
DEFAULT_PRINCIPAL_TYPE = "User"

_HOLDER_KEY = ["scope_id", "user_uuid"]
_DECISION_COLUMNS = ["user_type", "wanted_role", "held_role", "action", "problem"]


def parse_desired_roles(files: DataFrame, spec: RolesFileSpec) -> DataFrame:
    """Parse each checkout's roles file into one row per entry, or one ``problem`` row if malformed.

    Entries to ignore have a ``flaw``: ``invalid``, or ``superseded`` by a later entry.
    """

    def parse_entry(entry: Column, index: Column) -> Column:
        user_type = json.get_string(entry, "$.user_type")
        role = json.get_string(entry, "$.role")
        return struct(
            index.alias("entry_no"),
            json.get_string(entry, "$.user_uuid").alias("user_uuid"),
            coalesce(user_type, lit(DEFAULT_PRINCIPAL_TYPE)).alias("user_type"),
            coalesce(role, lit(spec.default_role)).alias("wanted_role"),
        )

    is_well_formed = forall("entries", json.is_object).eqNullSafe(True)
    is_valid = (
        isnotnull("user_uuid")
        & col("user_type").isin(*PRINCIPAL_TYPES)
        & col("wanted_role").isin(*spec.roles)
    )
    # Each workspace has one file, so a window partition is never larger than a single input row.
    principal_window = Window.partitionBy("workspace_id", "user_uuid")
    last_valid_no = F.max(when(is_valid, col("entry_no"))).over(principal_window)
    flaw = when(~is_valid, "invalid").when(
        col("entry_no") < last_valid_no, "superseded"
    )
    return (
        files.filter(col("file_path") == spec.path)
        .withColumn(
            "entries", json.get_array(json.parse(utf8_text(col("file_bytes"))), "$")
        )
        .withColumn("problem", when(~is_well_formed, "malformed_file"))
        .select(
            "workspace_id",
            explode_with_problems(transform("entries", parse_entry)),
            "problem",
        )
        .withColumn("flaw", flaw)
    )


def expand_roles_to_connections(
    desired_roles: DataFrame, connection_uses: DataFrame, objects: DataFrame
) -> DataFrame:
    """Expand each desired role to one row per connection (``scope_id``) used by its workspace.

    ``scope_id`` is empty if the workspace uses none. Sets ``flaw`` to ``no_connection`` if the tenant
    has no such connection, or ``conflict`` if checkouts declare different roles on it for a principal.
    """
    used_connections = connection_uses.selectExpr(
        "workspace_id", "connection_id AS scope_id"
    ).distinct()
    connections = objects.filter("kind = 'connection'").selectExpr(
        "object_id AS scope_id", "kind"
    )
    expanded = lookup(desired_roles, used_connections, "workspace_id").fillna(
        {"scope_id": ""}
    )
    connection_flaw = coalesce("flaw", when(isnull("kind"), "no_connection"))
    expanded = materialize(
        lookup(expanded, connections.distinct(), "scope_id").withColumn(
            "flaw", connection_flaw
        )
    )

    has_conflict = expr("min(wanted_role) != max(wanted_role) AS is_disputed")
    conflict_flags = (
        expanded.filter("flaw IS NULL").groupBy(*_HOLDER_KEY).agg(has_conflict)
    )
    conflict_flaw = coalesce("flaw", when(col("is_disputed"), "conflict"))
    return lookup(expanded, conflict_flags, _HOLDER_KEY).withColumn(
        "flaw", conflict_flaw
    )


def plan_roles(desired_roles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add the current ``held_role`` and the planned ``action`` to each desired role on a ``scope_id``."""
    action = (
        when(isnotnull("flaw"), col("flaw"))
        .when(isnull("held_role"), "add")
        .when(col("held_role") != col("wanted_role"), "update")
        .otherwise("keep")
    )
    current_roles = assignments.select(*ASSIGNMENT_KEY, "role_name").toDF(
        *_HOLDER_KEY, "held_role"
    )
    return lookup(desired_roles, current_roles, _HOLDER_KEY).withColumn(
        "action", action
    )


def build_role_upserts(
    assignments: DataFrame, grants: DataFrame, spec: RolesFileSpec
) -> DataFrame:
    """Build the assignment rows to upsert so that each desired role is granted on its ``scope_id``."""
    changes = grants.groupBy("scope_id", col("user_uuid").alias("principal_id")).agg(
        F.min("user_type").alias("user_type"), F.min("wanted_role").alias("wanted_role")
    )
    new_principal = struct(
        *(
            (col("user_type") if field.name == "kind" else lit(None)).alias(field.name)
            for field in assignments.schema["principal"].dataType
        )
    )
    merged = changes.join(assignments, ASSIGNMENT_KEY, "left").withColumns(
        {
            "scope_kind": coalesce("scope_kind", lit(spec.scope_kind)),
            "role_name": coalesce("wanted_role", "role_name"),
            "principal": coalesce("principal", new_principal),
        }
    )
    return merged.select(*assignments.columns)


def _sync_role_assignments(
    estate: Estate,
    out: Output,
    table: str,
    desired_roles: DataFrame,
    spec: RolesFileSpec,
) -> DataFrame:
    working_copy = open_assignments_copy(estate, out)
    plan = plan_roles(desired_roles, working_copy.rows).select(
        "workspace_id", "entry_no", *_HOLDER_KEY, *_DECISION_COLUMNS
    )
    plan = out.publish(table, plan, col("action").isin("invalid", "conflict"))
    working_copy.save(
        build_role_upserts(
            working_copy.rows, plan.filter("action IN ('add', 'update')"), spec
        )
    )
    return plan.filter("problem IS NULL").drop("problem")


def workspace_role_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Validate each checkout's desired workspace roles and upsert those that are new or changed.

    Publishes ``role_plan``, with malformed files and invalid entries flagged, and maintains a
    working copy of ``role_assignments``, which retains grants until they have landed.
    ``workspaces`` restricts the sync to the given workspace ids.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(
        estate, checkout, workspaces=workspaces, file_path=WORKSPACE_ROLES_SPEC.path
    )
    desired_roles = parse_desired_roles(files, WORKSPACE_ROLES_SPEC)
    scoped_roles = desired_roles.withColumn("scope_id", col("workspace_id"))
    return _sync_role_assignments(
        estate, out, "role_plan", scoped_roles, WORKSPACE_ROLES_SPEC
    ).drop("scope_id")


def connection_role_sync(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Validate and upsert each checkout's desired roles on the connections it uses.

    Publishes ``connection_role_plan``, with malformed files, invalid entries and conflicts between
    checkouts flagged, and maintains the working copy of ``role_assignments``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(
        estate, checkout, file_path=CONNECTION_ROLES_SPEC.path, table="support_files"
    )
    connection_uses = find_connection_uses(
        estate.catalog_items, estate.item_definitions
    )
    scoped_roles = expand_roles_to_connections(
        parse_desired_roles(files, CONNECTION_ROLES_SPEC),
        connection_uses,
        estate.tenant_objects,
    )
    plan = _sync_role_assignments(
        estate, out, "connection_role_plan", scoped_roles, CONNECTION_ROLES_SPEC
    )
    return plan.withColumnRenamed("scope_id", "connection_id")
