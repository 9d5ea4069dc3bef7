"""Set up a release chain for each project and assign its workspaces to stages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from estatebook.catalog.names import get_release_stages, build_workspace_lookup
from estatebook.functions.identifiers import derived_uuid
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.plans.copies import open_objects_copy
from estatebook.plans.provisioning import branch_mappings, new_workspace_id
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

# Stage names in release order, mapped to their workspace name suffixes.
STAGE_SUFFIXES = {"Development": "-DEV", "Test": "-STG", "Production": "-PRD"}
CHAIN_SUFFIX = " releases"

# Sentinel list position, so that chains that have not landed yet sort last.
_MAX_LIST_POSITION = 2**63 - 1


def derive_desired_stages(
    names: DataFrame, stages: Mapping[str, str], chain_suffix: str
) -> DataFrame:
    """Derive the ``chain_name`` and ``stage_name`` for each distinct ``workspace_name``.

    Only projects with multiple stage workspaces are included. ``wanted`` lists all of the project's
    stages in order. If several suffixes match a name, the longest takes precedence.
    """
    name, stage = col("workspace_name"), lit(None)
    for rank, (stage_name, suffix) in sorted(
        enumerate(stages.items()), key=lambda x: len(x[1][1])
    ):
        project = left(name, length(name) - len(suffix))
        stage_struct = struct(project, lit(rank), lit(stage_name), name)
        stage = when(name.endswith(suffix) & (project != ""), stage_struct).otherwise(
            stage
        )
    stage = stage.cast(
        "struct<project string, rank int, stage_name string, workspace_name string>"
    )
    # A project has at most one workspace name per stage.
    projects = names.select(stage.alias("stage")).dropna().groupBy("stage.project")
    projects = projects.agg(sort_array(collect_set("stage")).alias("members"))
    return projects.filter("size(members) > 1").select(
        concat("project", lit(chain_suffix)).alias("chain_name"),
        col("members.stage_name").alias("wanted"),
        inline("members"),
    )


def plan_stages(
    desired: DataFrame, workspaces: DataFrame, objects: DataFrame
) -> DataFrame:
    """Choose an action for each row of `derive_desired_stages`, based on the landed chains.

    ``chain_id`` and ``stages`` come from the existing chain, or are generated for a new one.
    """
    chains = objects.filter("kind = 'release_chain' AND display_name IS NOT NULL")
    chains = first_per_key(
        chains, ["display_name"], ["list_pos", "object_id"]
    ).selectExpr(
        "display_name AS chain_name", "object_id AS existing_chain_id", "stages"
    )
    existing = build_workspace_lookup(workspaces).toDF(
        "workspace_name", "existing_workspace_id"
    )
    assigned = (
        get_release_stages(objects).select("stage_workspace_id", lit(True)).distinct()
    )
    joined = desired.join(chains, "chain_name", "left").join(
        existing, "workspace_name", "left"
    )
    joined = lookup(
        joined,
        assigned.toDF("existing_workspace_id", "is_taken"),
        "existing_workspace_id",
    )

    def build_empty_stage(stage_name: Column) -> Column:
        return struct(derived_uuid("chain_id", stage_name), stage_name, lit(None))

    new_chain_id = derived_uuid(lit("release_chain"), "chain_name")
    new_stages = transform("wanted", build_empty_stage).cast(
        objects.schema["stages"].dataType
    )
    action = (
        when(col("held_workspace_id") == col("existing_workspace_id"), "keep")
        .when(col("is_taken"), "assigned_elsewhere")
        .when(isnull("stage_no"), "no_stage")
        .when(isnotnull("held_workspace_id"), "occupied")
        .otherwise("assign")
    )
    stage_index = "int(nullif(array_position(stages.display_name, stage_name), 0) - 1)"
    return (
        joined.withColumn("chain_id", coalesce("existing_chain_id", new_chain_id))
        .withColumn(
            "stages", when(size("stages") > 0, col("stages")).otherwise(new_stages)
        )
        .withColumn("stage_no", expr(stage_index))
        .withColumn("held_workspace_id", get("stages.workspace_id", "stage_no"))
        .select(
            "workspace_name",
            "existing_workspace_id",
            "chain_name",
            "existing_chain_id",
            "stage_name",
            "stage_no",
            "held_workspace_id",
            action.alias("action"),
            "chain_id",
            "stages",
        )
    )


def build_updated_chains(plan: DataFrame, objects: DataFrame) -> DataFrame:
    """Return planned chains as rows of the distinct ``objects``, with new assignments applied."""
    workspace_id = coalesce("existing_workspace_id", new_workspace_id("workspace_name"))
    assignment = when(col("action") == "assign", struct("stage_no", workspace_id))
    chains = plan.groupBy(
        col("chain_id").alias("object_id"), "chain_name", "stages"
    ).agg(map_from_entries(collect_list(assignment)).alias("assigned"))

    def apply_assignment(stage: Column, index: Column) -> Column:
        assigned = try_element_at("assigned", index)
        return when(assigned.isNull(), stage).otherwise(
            stage.withField("workspace_id", assigned)
        )

    return chains.join(objects.drop("stages"), "object_id", "left").withColumns(
        {
            "kind": lit("release_chain"),
            "list_pos": coalesce("list_pos", lit(_MAX_LIST_POSITION)),
            "display_name": col("chain_name"),
            "stages": transform("stages", apply_assignment),
        }
    )


def release_chain_setup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    stages: Mapping[str, str] = STAGE_SUFFIXES,
    chain_ending: str = CHAIN_SUFFIX,
) -> DataFrame:
    """Set up a release chain for each project with multiple stage workspaces, and assign them.

    Includes workspaces created by `workspace_provisioning`. ``stages`` maps stage names, in order,
    to workspace name suffixes. A chain's name is its project name followed by ``chain_ending``.
    Existing assignments are never removed. Publishes ``stage_assignments``, flagging those that
    cannot be applied, and updates the working copy of ``tenant_objects``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    mappings = branch_mappings(estate.support_files, estate.workspaces).filter(
        "problem IS NULL"
    )
    provisioned = mappings.select("project", inline("entries")).selectExpr(
        "project || suffix"
    )
    names = estate.workspaces.selectExpr("display_name AS workspace_name").union(
        provisioned
    )

    desired = derive_desired_stages(names, stages, chain_ending)
    plan = plan_stages(desired, estate.workspaces, estate.tenant_objects)
    plan = out.publish("stage_assignments", plan, ~col("action").isin("keep", "assign"))
    working_copy = open_objects_copy(estate, out)
    working_copy.save(build_updated_chains(plan, working_copy.landed))
    return plan.drop("chain_id", "stages")
