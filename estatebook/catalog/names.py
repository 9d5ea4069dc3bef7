"""Resolve the name-or-id arguments of deployment scripts in bulk.

Each listing is deduplicated into a lookup table with the first listed object per name, and the
references are joined to it. Names must match exactly, including case, whitespace and Unicode form.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_element_at,
    when,
)

from estatebook.functions.identifiers import is_uuid
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

TENANT_KINDS = (
    "workspace",
    "capacity",
    "connection",
    "gateway",
    "domain",
    "tag",
    "release_chain",
)
PRINCIPAL_KINDS = ("user", "group", "application", "service_principal")

# Item types that can be referenced by bare name. Any item can be referenced as ``name.Type``.
NAMED_TYPES = (
    "Notebook",
    "DataPipeline",
    "Dataflow",
    "SemanticModel",
    "Report",
    "VariableLibrary",
    "Lakehouse",
    "Warehouse",
    "Environment",
)

# Suffix appended to the project name to form each branch's target workspace name.
BRANCH_SUFFIXES = {
    "main": "-PRD",
    "master": "-PRD",
    "dev": "-DEV",
    "develop": "-DEV",
    "staging": "-STG",
}


def _build_name_lookup(candidates: DataFrame, *scope_keys: str) -> DataFrame:
    """Keep the first listed ``(*scope_keys, name, id, list_pos, ...)`` row per scope and name."""
    deduplicated = first_per_key(
        candidates.filter("name IS NOT NULL"), [*scope_keys, "name"], ["list_pos", "id"]
    )
    return deduplicated.drop("list_pos")


def _resolve(
    df: DataFrame, ref_column: str, name_lookup: DataFrame, *scope_keys: str
) -> DataFrame:
    """Add ``resolution`` and ``resolved_id``. UUIDs pass through with no existence check."""
    refs = df.withColumns({"name": col(ref_column), "by_id": is_uuid(col(ref_column))})
    by_id, by_name = col("by_id"), isnotnull("id")
    return lookup(refs, name_lookup, [*scope_keys, "name"]).select(
        *df.columns,
        when(by_id, "uuid")
        .when(by_name, "name")
        .otherwise("unresolved")
        .alias("resolution"),
        when(by_id, col(ref_column)).otherwise(col("id")).alias("resolved_id"),
    )


def _resolve_scope(
    df: DataFrame, name_lookup: DataFrame, output_column: str
) -> DataFrame:
    resolved = _resolve(df, "scope_text", name_lookup)
    return resolved.drop("resolution").withColumnRenamed("resolved_id", output_column)


def _filter_by_kind(df: DataFrame, *kinds: str) -> DataFrame:
    return df.filter(col("kind").isin(*kinds))


def build_workspace_lookup(workspaces: DataFrame) -> DataFrame:
    """Build a ``(name, id)`` lookup table with the first listed workspace per name."""
    candidates = workspaces.selectExpr(
        "display_name AS name", "workspace_id AS id", "list_pos"
    )
    return _build_name_lookup(candidates)


def resolve_object_ids(
    objects: DataFrame, kind: str, references: Iterable[str]
) -> dict[str, str]:
    """Map names or ids from job options to object ids. Raise ``ValueError`` if any is unknown."""
    if not (unique_refs := set(references)):
        return {}
    candidates = _filter_by_kind(objects, kind).selectExpr(
        "explode(array(object_id, display_name)) AS asked", "object_id", "list_pos"
    )
    order_by = [col("asked") != col("object_id"), "list_pos", "object_id"]
    matches = first_per_key(
        candidates.filter(col("asked").isin(unique_refs)), ["asked"], order_by
    )
    ids = dict(matches.select("asked", "object_id").collect())
    if unresolved := sorted(unique_refs - ids.keys()):
        raise ValueError(f"There is no such {kind}: {', '.join(unresolved)}")
    return ids


def resolve_workspace_ids(
    workspaces: DataFrame, references: Iterable[str]
) -> dict[str, str]:
    """Resolve workspace names or ids using `resolve_object_ids`."""
    objects = workspaces.selectExpr(
        "workspace_id AS object_id", "'workspace' AS kind", "*"
    )
    return resolve_object_ids(objects, "workspace", references)


def build_tenant_lookup(workspaces: DataFrame, objects: DataFrame) -> DataFrame:
    """Return ``(kind, name, id)`` for the first listed tenant-wide object per kind and name."""
    object_names = _filter_by_kind(
        objects.filter("kind != 'workspace'"), *TENANT_KINDS
    ).selectExpr("kind", "display_name AS name", "object_id AS id", "list_pos")
    workspace_names = workspaces.selectExpr(
        "'workspace'", "display_name", "workspace_id", "list_pos"
    )
    return _build_name_lookup(object_names.union(workspace_names), "kind")


def resolve_in_tenant(references: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Resolve references to tenant-wide objects. ``references`` may be a streaming DataFrame."""
    return _resolve(
        _filter_by_kind(references, *TENANT_KINDS),
        "reference_text",
        name_lookup,
        "kind",
    )


def resolve_in_workspaces(
    references: DataFrame, workspaces: DataFrame, items: DataFrame, folders: DataFrame
) -> DataFrame:
    """Resolve item and folder references within the workspace identified by their scope."""

    def select_candidates(
        df: DataFrame, kind: Column, name: Column, id_column: str
    ) -> DataFrame:
        return df.select("workspace_id", kind, name, id_column, "list_pos").toDF(
            "workspace_id", "kind", "name", "id", "list_pos"
        )

    name = col("display_name")
    item_type = col("item_type")
    candidates = (
        select_candidates(
            items, lit("item"), concat(name, lit("."), item_type), "item_id"
        )
        .union(
            select_candidates(
                items.filter(item_type.isin(*NAMED_TYPES)), item_type, name, "item_id"
            )
        )
        .union(select_candidates(folders, lit("folder"), name, "folder_id"))
    )
    refs = _filter_by_kind(references, "item", "folder", *NAMED_TYPES)
    scoped_refs = _resolve_scope(
        refs, build_workspace_lookup(workspaces), "workspace_id"
    )
    scope_keys = ("workspace_id", "kind")
    return _resolve(
        scoped_refs,
        "reference_text",
        _build_name_lookup(candidates, *scope_keys),
        *scope_keys,
    )


def resolve_in_directory(references: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve principal references by id if they are UUIDs, and by name otherwise."""
    principal_name = expr("IF(kind = 'user', user_principal_name, display_name)")
    keys = create_map(lit("id_to_name"), "object_id", lit("name_to_id"), principal_name)
    candidates = _filter_by_kind(objects, *PRINCIPAL_KINDS).select(
        "kind",
        explode(keys).alias("direction", "name"),
        col("object_id").alias("id"),
        principal_name.alias("principal_name"),
        "list_pos",
    )
    text = col("reference_text")
    principal_refs = _filter_by_kind(references, *PRINCIPAL_KINDS).withColumns(
        {
            "name": text,
            "direction": when(is_uuid(text), "id_to_name").otherwise("name_to_id"),
        }
    )
    joined = lookup(
        principal_refs,
        _build_name_lookup(candidates, "kind", "direction"),
        ["kind", "direction", "name"],
    )
    return joined.selectExpr(
        "reference_id",
        "kind",
        "reference_text",
        "direction",
        "id IS NOT NULL AS found",
        "id AS principal_id",
        "principal_name",
    )


def get_release_stages(objects: DataFrame) -> DataFrame:
    """Return the distinct stages of each release chain, with the next stage's workspace id."""
    stages = _filter_by_kind(objects, "release_chain").select(
        "object_id", "stages", posexplode("stages").alias("stage_no", "stage")
    )
    return stages.selectExpr(
        "object_id AS chain_id",
        "stage_no",
        "stage.display_name AS stage_name",
        "stage.stage_id",
        "stage.workspace_id AS stage_workspace_id",
        "get(stages, stage_no + 1).workspace_id AS next_workspace_id",
    ).distinct()


def resolve_stages(references: DataFrame, objects: DataFrame) -> DataFrame:
    """Resolve each stage reference to the first stage of that name in its scope's release chain."""
    chains = _filter_by_kind(objects, "release_chain").selectExpr(
        "display_name AS name", "object_id AS id", "list_pos"
    )
    stage_refs = _resolve_scope(
        _filter_by_kind(references, "stage"), _build_name_lookup(chains), "chain_id"
    )
    join_keys = ["chain_id", "stage_name"]
    stages = first_per_key(get_release_stages(objects), join_keys, ["stage_no"])
    return lookup(
        stage_refs.withColumnRenamed("reference_text", "stage_name"), stages, join_keys
    ).select("reference_id", "chain_id", "stage_no", "stage_id", "stage_workspace_id")


def resolve_branches(
    references: DataFrame,
    workspaces: DataFrame,
    suffixes: Mapping[str, str] = BRANCH_SUFFIXES,
) -> DataFrame:
    """Resolve each project branch reference to the workspace it deploys to."""
    suffix_map = create_map(*(lit(text) for pair in suffixes.items() for text in pair))
    suffix = try_element_at(suffix_map.cast("map<string, string>"), "reference_text")
    branch_refs = _filter_by_kind(references, "branch").select(
        "reference_id",
        suffix.alias("suffix"),
        concat("scope_text", suffix).alias("workspace_name"),
    )
    outcome = (
        when(isnull("suffix"), "unmapped_branch")
        .when(isnull("workspace_id"), "no_workspace")
        .otherwise("resolved")
    )
    workspace_lookup = build_workspace_lookup(workspaces).toDF(
        "workspace_name", "workspace_id"
    )
    return lookup(branch_refs, workspace_lookup, "workspace_name").withColumn(
        "outcome", outcome
    )


def resolve_tenant_names(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve references to workspaces, capacities, connections, gateways, domains, tags, chains.

    Publishes ``tenant_references``, flagging unresolved references.
    """
    estate = Estate(spark, source)
    name_lookup = build_tenant_lookup(estate.workspaces, estate.tenant_objects)
    resolved = resolve_in_tenant(estate.name_references, name_lookup)
    published = Output(spark, output).publish(
        "tenant_references", resolved, isnull("resolved_id")
    )
    return published.select("reference_id", "kind", "resolution", "resolved_id")


def resolve_item_names(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve item and folder references within a workspace specified by name or id.

    Publishes ``item_references``, flagging unresolved references.
    """
    estate = Estate(spark, source)
    resolved = resolve_in_workspaces(
        estate.name_references, estate.workspaces, estate.catalog_items, estate.folders
    )
    published = Output(spark, output).publish(
        "item_references", resolved, isnull("resolved_id")
    )
    return published.select(
        "reference_id", "kind", "workspace_id", "resolution", "resolved_id"
    )


def resolve_principals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Look up users, groups, applications and service principals by name or id.

    Publishes ``principal_references``, flagging unresolved references.
    """
    estate = Estate(spark, source)
    resolved = resolve_in_directory(estate.name_references, estate.tenant_objects)
    published = Output(spark, output).publish(
        "principal_references", resolved, ~col("found")
    )
    return published.drop("reference_text")


def resolve_release_stages(spark: SparkSession, source: str) -> DataFrame:
    """Resolve stage names within a release chain to their stage and workspace ids."""
    estate = Estate(spark, source)
    return resolve_stages(estate.name_references, estate.tenant_objects)


def resolve_branch_workspaces(
    spark: SparkSession, source: str, suffixes: Mapping[str, str] = BRANCH_SUFFIXES
) -> DataFrame:
    """Find the workspace that each project's git branch deploys to."""
    estate = Estate(spark, source)
    return resolve_branches(estate.name_references, estate.workspaces, suffixes)
