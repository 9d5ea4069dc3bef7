"""Provision the stage workspaces required by each project's branch mapping."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    inline,
    isnull,
    left,
    length,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)

from estatebook.catalog.names import build_workspace_lookup
from estatebook.functions import json
from estatebook.functions.encoding import utf8_text
from estatebook.functions.evaluation import evaluate_once
from estatebook.functions.identifiers import derived_uuid
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.plans import roles
from estatebook.plans.copies import (
    ASSIGNMENT_KEY,
    open_assignments_copy,
    open_workspaces_copy,
)
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

# File in the checkout root that maps git branches to workspace name suffixes.
BRANCHES_FILE = "branches.json"


def new_workspace_id(name_col: str) -> Column:
    """Derive a placeholder ID from the workspace name, used until the workspace is ingested."""
    return derived_uuid(lit("workspace"), name_col)


def branch_mappings(files: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return each checkout's ``project`` and branch mapping ``entries``, or a ``problem`` if invalid.

    The project is the checkout's workspace name with the longest matching suffix removed.
    """

    def parse_entry(member: Column) -> Column:
        suffix = json.get_string(member["value"], "$")
        return struct(member["key"].alias("branch"), suffix.alias("suffix"))

    workspace_name = col("display_name")
    members = json.members(json.parse_object(utf8_text(col("file_bytes"))))
    entries = F.filter(
        transform(map_entries(members), parse_entry),
        lambda entry: entry["suffix"] != "",
    )
    matching_suffixes = F.filter(
        "entries.suffix", lambda suffix: workspace_name.endswith(suffix)
    )
    max_suffix_length = array_max(
        transform(matching_suffixes, lambda suffix: length(suffix))
    )
    problem = (
        when(isnull("entries"), "malformed_file")
        .when(workspace_name.isNull(), "unknown_workspace")
        .when(isnull("project"), "no_suffix_fits")
    )
    parsed = files.filter(col("file_path") == BRANCHES_FILE).withColumn(
        "entries", evaluate_once(entries)
    )
    return (
        lookup(parsed, workspaces, "workspace_id")
        .withColumn(
            "project", left(workspace_name, length(workspace_name) - max_suffix_length)
        )
        .select(
            "workspace_id", "list_pos", "project", "entries", problem.alias("problem")
        )
    )


def plan_workspaces(
    mappings: DataFrame, workspaces: DataFrame, desired_roles: DataFrame
) -> DataFrame:
    """Assign a ``keep`` or ``create`` action to every workspace required by a branch mapping.

    A new workspace inherits its capacity from the first listed workspace that requires it, and its
    ``desired_roles`` from that workspace's checkout.
    """
    required = (
        mappings.select("*", inline("entries"))
        .groupBy(concat("project", "suffix").alias("workspace_name"))
        .agg(
            array_join(sort_array(collect_set("branch")), ",").alias("branches"),
            count_distinct("workspace_id").alias("checkouts"),
            F.min(struct("list_pos", "workspace_id"))["workspace_id"].alias(
                "workspace_id"
            ),
        )
    )
    existing = build_workspace_lookup(workspaces).toDF("workspace_name", "existing_id")
    sources = workspaces.join(
        desired_roles.groupBy("workspace_id").count(), "workspace_id", "left"
    )
    return lookup(
        lookup(required, existing, "workspace_name"), sources, "workspace_id"
    ).selectExpr(
        "workspace_name",
        "branches",
        "checkouts",
        "workspace_id AS source_workspace_id",
        "existing_id",
        "IF(existing_id IS NULL, 'create', 'keep') AS action",
        "IF(existing_id IS NULL, capacity_id, NULL) AS capacity_id",
        "IF(existing_id IS NULL, int(coalesce(count, 0)), NULL) AS role_count",
    )


def _remap_pending_roles(workspaces: DataFrame, pending: DataFrame) -> DataFrame:
    """Remap pending roles from a provisioned workspace's placeholder ID to its ingested ID."""
    id_mapping = build_workspace_lookup(workspaces).select(
        new_workspace_id("name"), "id"
    )
    remapped = lookup(pending, id_mapping.toDF("scope_id", "id"), "scope_id")
    remapped = remapped.withColumn("scope_id", coalesce("id", "scope_id"))
    return first_per_key(remapped, ASSIGNMENT_KEY, [asc_nulls_first("id")]).drop("id")


def workspace_provisioning(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Provision the stage workspaces required by each project's branch mapping.

    Publishes ``workspace_plan`` and ``branch_mappings``, with unusable mappings quarantined.
    Maintains copies of ``workspaces`` and ``role_assignments``, which retain a created workspace
    until one with the same name is ingested.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    workspaces_copy = open_workspaces_copy(estate, out)
    workspaces = workspaces_copy.rows
    mappings = branch_mappings(estate.support_files, workspaces)
    mappings = out.publish_valid("branch_mappings", mappings)
    desired_roles = roles.parse_desired_roles(
        estate.repo_files, roles.WORKSPACE_ROLES_SPEC
    ).filter("flaw IS NULL")
    plan = out.publish(
        "workspace_plan", plan_workspaces(mappings, workspaces, desired_roles)
    )

    to_create = plan.filter("action = 'create'").select(
        col("source_workspace_id").alias("workspace_id"),
        "workspace_name",
        new_workspace_id("workspace_name").alias("scope_id"),
    )
    # Save roles first: if the run fails between the two writes, a retry still sees the workspace
    # as missing.
    grants = lookup(desired_roles, to_create, "workspace_id", "inner")
    assignments_copy = open_assignments_copy(
        estate, out, partial(_remap_pending_roles, workspaces_copy.landed)
    )
    assignments_copy.save(
        roles.build_role_upserts(
            assignments_copy.rows, grants, roles.WORKSPACE_ROLES_SPEC
        )
    )
    new_workspaces = lookup(to_create, workspaces, "workspace_id").withColumns(
        {"workspace_id": col("scope_id"), "display_name": col("workspace_name")}
    )
    workspaces_copy.save(new_workspaces)
    return plan
