"""Assign capacities to workspaces that have no valid capacity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from estatebook.catalog.names import (
    resolve_object_ids,
    get_release_stages,
    resolve_workspace_ids,
)
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.plans.copies import WorkingCopy, open_workspaces_copy
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# Scopes searched for a workspace's peers, in priority order.
BASES = ("chain", "domain", "tenant")

_GROUP_KEY = ["nearness", "group"]
_CHOICE_SCHEMA = "workspace_id string, new_capacity_id string"


def choose_peer_capacities(workspaces: DataFrame, objects: DataFrame) -> DataFrame:
    """For each workspace with a ``problem``, choose the most common capacity of its nearest peers.

    Peers are the workspaces without a problem, and carry their capacity's ``listed_at``. Votes are
    aggregated per group and then joined to its members, avoiding a pairwise workspace-to-peer join.
    """
    unassigned = workspaces.filter("problem IS NOT NULL")
    assigned = workspaces.filter("problem IS NULL")
    chain_groups, chain_peers = _group_by_chains(unassigned, assigned, objects)
    fallback_scopes = "stack(2, 1, nullif(domain_id, ''), 2, '') AS (nearness, group)"
    vote_cols = "capacity_id", "listed_at"
    votes = chain_peers.selectExpr("0 AS nearness", "group", *vote_cols)
    votes = votes.union(assigned.selectExpr(fallback_scopes, *vote_cols))
    top_capacities = (
        votes.groupBy(*_GROUP_KEY, *vote_cols)
        .agg(count("*").alias("votes"))
        .groupBy(*_GROUP_KEY)
        .agg(
            expr("min(struct(-votes, listed_at, capacity_id, votes)) AS won"),
            F.sum("votes"),
        )
        .toDF(*_GROUP_KEY, "won", "peers")
    )
    members = chain_groups.selectExpr("0 AS nearness", "group", "workspace_id")
    members = members.union(unassigned.selectExpr(fallback_scopes, "workspace_id"))
    candidates = lookup(members, top_capacities, _GROUP_KEY, "inner")
    return first_per_key(candidates, ["workspace_id"], ["nearness"]).select(
        "workspace_id",
        col("won.capacity_id").alias("new_capacity_id"),
        get(lit(list(BASES)), "nearness").alias("basis"),
        "peers",
        "won.votes",
    )


def plan_capacities(
    workspaces: DataFrame, objects: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Plan a capacity for each distinct workspace that has an override or no listed capacity."""
    capacities = objects.filter("kind = 'capacity'").select(
        "object_id", "display_name", "list_pos"
    )
    listed = (
        capacities.select("object_id", "list_pos")
        .toDF("capacity_id", "listed_at")
        .distinct()
    )
    problem = when(expr("nullif(capacity_id, '') IS NULL"), "no_capacity").when(
        isnull("listed_at"), "unknown_capacity"
    )
    validated = materialize(
        lookup(workspaces, listed, "capacity_id").withColumn("problem", problem)
    )

    inferred = choose_peer_capacities(validated, objects).join(
        overrides, "workspace_id", "left_anti"
    )
    choices = inferred.unionByName(overrides.withColumn("basis", lit("explicit")), True)
    names = (
        capacities.drop("list_pos").toDF("new_capacity_id", "capacity_name").distinct()
    )
    to_assign = validated.join(choices, "workspace_id", "left").filter(
        "coalesce(problem, basis) IS NOT NULL"
    )
    return lookup(to_assign, names, "new_capacity_id").selectExpr(
        "workspace_id",
        "capacity_id AS old_capacity_id",
        "problem",
        "coalesce(basis, 'none') AS basis",
        "new_capacity_id",
        "capacity_name",
        "coalesce(peers, 0) AS peers",
        "coalesce(votes, 0) AS votes",
    )


def _group_by_chains(
    unassigned: DataFrame, assigned: DataFrame, objects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group`` of each unassigned workspace in a release chain, and each group's peers.

    Workspaces in exactly the same chains form one group, keyed by a hash of the chain IDs.
    """
    stages = get_release_stages(objects).selectExpr(
        "chain_id", "stage_workspace_id AS workspace_id"
    )
    memberships = lookup(stages.distinct(), unassigned, "workspace_id", "left_semi")
    digest = array(*(bit_xor(xxhash64(lit(seed), "chain_id")) for seed in range(2)))
    groups = memberships.groupBy("workspace_id").agg(
        digest.cast("string").alias("group")
    )
    chains = (
        lookup(memberships, groups, "workspace_id")
        .select("group", "chain_id")
        .distinct()
    )
    peers = (
        lookup(stages, chains, "chain_id", "inner")
        .select("group", "workspace_id")
        .distinct()
    )
    return groups, lookup(peers, assigned, "workspace_id", "inner")


def _load_explicit_assignments(
    estate: Estate,
    out: Output,
    working_copy: WorkingCopy,
    assignments: Mapping[str, str | None],
) -> DataFrame:
    """Resolve ``assignments`` to IDs and add explicit assignments pending from an earlier run."""
    workspace_ids = resolve_workspace_ids(estate.workspaces, assignments)
    capacity_ids = resolve_object_ids(
        estate.tenant_objects, "capacity", filter(None, assignments.values())
    )
    resolved = {
        workspace_ids[workspace]: capacity_ids.get(capacity)
        for workspace, capacity in assignments.items()
    }
    requested = estate.spark.createDataFrame(resolved.items(), _CHOICE_SCHEMA)
    previous = out.read("capacity_plan")
    if previous is None:
        return requested if resolved else requested.limit(0)
    previous = previous.filter("basis = 'explicit'").join(
        requested, "workspace_id", "left_anti"
    )
    for table, column in (
        (working_copy.landed, "old_capacity_id"),
        (working_copy.rows, "new_capacity_id"),
    ):
        joined = previous.join(
            table.select("workspace_id", "capacity_id"), "workspace_id"
        )
        previous = joined.filter(f"capacity_id <=> {column}").drop("capacity_id")
    listed = estate.tenant_objects.selectExpr(
        "object_id AS new_capacity_id", "kind"
    ).distinct()
    pending = lookup(previous, listed, "new_capacity_id")
    pending = pending.filter("kind = 'capacity' OR new_capacity_id IS NULL")
    return requested.union(pending.select(*requested.columns))


def capacity_assignment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    assignments: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Assign each workspace with a missing or deleted capacity to its peers' most common capacity.

    Peers are the landed workspaces in its release chains, falling back to its domain and then the
    tenant. ``assignments`` maps workspaces to capacities, both by name or ID, and takes precedence;
    None unassigns a workspace. Publishes ``capacity_plan``, flagging workspaces for which no
    capacity was found, and updates the working copy of ``workspaces``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    working_copy = open_workspaces_copy(estate, out)
    overrides = _load_explicit_assignments(estate, out, working_copy, assignments or {})
    plan = plan_capacities(working_copy.landed, estate.tenant_objects, overrides)
    plan = out.publish("capacity_plan", plan, col("basis") == "none")
    updates = plan.selectExpr(
        "workspace_id", "IF(basis = 'none', old_capacity_id, new_capacity_id)"
    )
    updates = updates.toDF("workspace_id", "capacity_id")
    working_copy.save(
        working_copy.rows.drop("capacity_id").join(updates, "workspace_id")
    )
    return plan
