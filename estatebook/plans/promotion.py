"""Promote items from each release stage to the next.

All selected stages advance one step at the same time, each from the state ingested before the run.
Content therefore needs one run and one further ingestion per stage to reach production.

Each item first receives the parameter values resolved by `stage_settings`. Every remaining ID, name
and address of another stage, in any of its files, is then remapped to its counterpart in the target.
An item with any unresolved reference is held back, so promoted items never reference another stage.
A new store has no address until it exists, so items that need the address follow in the next run.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from estatebook import item_types
from estatebook.catalog.folders import folder_tree
from estatebook.catalog.items import ITEM_NAME_KEY, deduplicate_by_name, with_item_paths
from estatebook.catalog.names import get_release_stages
from estatebook.definitions.fetches import CurrentPayloads
from estatebook.functions.identifiers import derived_uuid
from estatebook.operators.joins import lookup, prefilter_by_keys
from estatebook.operators.layering import compute_layers
from estatebook.plans import promoted_files
from estatebook.plans.folders import FOLDER_PATH_KEY, plan_folders, publish_new_folders
from estatebook.plans.references import StageReferences
from estatebook.plans.shortcuts import promote_shortcuts
from estatebook.plans.stage_settings import resolve_target_values
from estatebook.plans.stages import (
    MOVE_KEY,
    TARGET_WORKSPACE_COLUMN,
    get_stage_pairs,
    get_moves_from_deduplicated,
)
from estatebook.plans.store import DeployedItems, new_item_id
from estatebook.session import run_concurrently
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize, release
from estatebook.templates import reports

_STAGE_KEY = ["chain_id", "stage_no"]
_COUNT_COLUMNS = ["settings_applied", "values_kept", "links_moved"]
_CHANGE_COLUMNS = [
    *ITEM_NAME_KEY,
    "item_id",
    "description",
    "source_path",
    "target_folder",
]


def select_chains(objects: DataFrame, chain: str | None) -> DataFrame:
    """Return the first listed release chain with this ID or name, or all if ``chain`` is None."""
    chains = objects.filter("kind = 'release_chain'")
    if chain is None:
        return chains
    matching = chains.filter(lit(chain).isin(col("object_id"), col("display_name")))
    if (first_match := matching.sort("list_pos", "object_id").first()) is None:
        raise ValueError(f"There is no release chain {chain!r}.")
    return chains.filter(col("object_id") == first_match.object_id)


def select_promotion_pairs(chains: DataFrame, stage: str | None = None) -> DataFrame:
    """Return stage pairs with different workspaces, optionally filtered by source stage ID or name.

    If several pairs share a target workspace, ``feeds_target`` is true only for the first.
    """
    pairs = get_stage_pairs(chains).filter(
        col("source_workspace_id") != col(TARGET_WORKSPACE_COLUMN)
    )
    if stage is not None:
        matches_stage = lit(stage).isin(col("stage_id"), col("stage_name"))
        pairs = pairs.join(
            get_release_stages(chains).filter(matches_stage), _STAGE_KEY, "left_semi"
        )
    first_sources = pairs.groupBy(TARGET_WORKSPACE_COLUMN).agg(
        F.min(struct(*_STAGE_KEY)).alias("feeder")
    )
    feeds_target = struct(*_STAGE_KEY) == col("feeder")
    return (
        lookup(pairs, first_sources, TARGET_WORKSPACE_COLUMN)
        .withColumn("feeds_target", feeds_target)
        .drop("feeder")
    )


def find_candidate_moves(
    pairs: DataFrame, inspected_items: DataFrame, items: Sequence[str] | None
) -> DataFrame:
    """Return the moves of deployable items, with a ``hold_reason`` for those known to be blocked.

    ``item_id`` is the ID of the existing target item, or the ID it would be created with.
    """
    candidates = inspected_items.filter(
        col("item_type").isin(*item_types.DEPLOYABLE_TYPES)
    )
    if items is not None:
        candidates = candidates.filter(
            concat_ws(".", "display_name", "item_type").isin(list(items))
        )
    moves = get_moves_from_deduplicated(
        pairs, candidates, "item_path", "directory", "description", "obstacle"
    )
    return moves.withColumns(
        {
            "hold_reason": expr(
                "IF(feeds_target, source.obstacle, 'target_fed_by_other_stage')"
            ),
            "item_id": coalesce("target_item_id", new_item_id(TARGET_WORKSPACE_COLUMN)),
            "target": struct("target.item_path"),
        }
    )


def build_drafts(
    moves: DataFrame,
    target_values: DataFrame,
    inspected_items: DataFrame,
    references: StageReferences,
) -> DataFrame:
    """Apply the target values to each move's main ``text`` and collect all its files' ``mentions``."""
    entries = collect_list(struct("parameter_name", "target_value"))
    changes = (
        target_values.filter("target_value != source_value")
        .groupBy(*MOVE_KEY)
        .agg(
            map_from_entries(entries).alias("new_values"),
            count_if(col("origin") == "setting").alias("settings_applied"),
            count_if(col("origin") == "deployed").alias("values_kept"),
        )
    )
    contents = inspected_items.selectExpr(
        "item_id AS source_item_id", "text", "values", "files"
    )
    contents = prefilter_by_keys(contents, moves, "source_item_id")
    non_main_mentions = coalesce(flatten("files.mentions"), array())
    return (
        lookup(moves.join(changes, MOVE_KEY, "left"), contents, "source_item_id")
        .withColumn("text", promoted_files.with_new_values(col("new_values")))
        .select(
            *MOVE_KEY,
            TARGET_WORKSPACE_COLUMN,
            "item_id",
            "text",
            "files",
            *_COUNT_COLUMNS[:2],
        )
        .withColumn(
            "mentions", array_union(references.mentions(col("text")), non_main_mentions)
        )
    )


def with_drafts(
    changes: DataFrame, drafts: DataFrame, resolved_refs: DataFrame
) -> DataFrame:
    """Add each move's ``text``, ``files`` and ``links`` (its references, longest first).

    The inputs are partitioned by source item, so joining the source payloads needs no extra shuffle.
    """
    link = struct(-length("source_text"), "form", "source_text", "target_text")
    inputs = (
        changes.select(
            *MOVE_KEY, struct(*changes.drop(*MOVE_KEY).columns).alias("change")
        ),
        drafts.select(*MOVE_KEY, struct("text", "files").alias("draft")),
        resolved_refs.select(*MOVE_KEY, link.alias("link")),
    )
    links = sort_array(collect_list("link")).alias("links")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
        .repartition("source_item_id")
        .groupBy(*MOVE_KEY)
        .agg(
            links,
            *(any_value(column, True).alias(column) for column in ("change", "draft")),
        )
        .filter("change IS NOT NULL")
        .select(*MOVE_KEY, "change.*", "draft.*", "links")
    )


def assign_waves(resolved_refs: DataFrame, planned_items: DataFrame) -> DataFrame:
    """Assign each item with references a deployment ``wave``, or a ``reason`` if it is blocked.

    An item is deployed in a later wave than the new ``planned_items`` it references. If any of
    those is held back or has a circular dependency, the item is held back too.
    """
    unresolved_text = when(isnull("target_text"), col("source_text"))
    items = resolved_refs.groupBy(*MOVE_KEY, "item_id").agg(
        count_if(col("source_text") != col("target_text")).alias("links_moved"),
        F.min(unresolved_text).alias("untranslated"),
    )
    new_ids = planned_items.selectExpr("item_id AS target_text")
    dependencies = lookup(
        resolved_refs.filter("target_text != item_id"),
        new_ids,
        "target_text",
        "left_semi",
    )
    # Unresolved references become self-loops, so neither the item nor its dependents get a layer.
    edges = dependencies.union(resolved_refs.filter("target_text IS NULL")).selectExpr(
        "coalesce(target_text, item_id) AS source",
        "item_id AS target",
        TARGET_WORKSPACE_COLUMN,
    )
    layers = compute_layers(edges, home=TARGET_WORKSPACE_COLUMN)
    reason = when(isnotnull("untranslated"), "reference_without_counterpart").when(
        col("is_stuck"), "needed_item_not_created"
    )
    waves = layers.selectExpr(
        "node AS item_id", "layer AS wave", "layer IS NULL AS is_stuck"
    )
    return lookup(items, waves, "item_id").withColumn("reason", reason).drop("item_id")


def plan_promotion(moves: DataFrame, drafts: DataFrame, waves: DataFrame) -> DataFrame:
    """Determine the ``action`` for each candidate move. Existing stores are left unchanged."""
    action = (
        when(isnotnull("hold_reason"), "hold")
        .when(isnull("target_item_id"), "create")
        .when(col("item_type").isin(*item_types.STORE_TYPES), "keep")
        .otherwise("update")
    )
    return (
        moves.join(drafts.select(*MOVE_KEY, *_COUNT_COLUMNS[:2]), MOVE_KEY, "left")
        .join(waves, MOVE_KEY, "left")
        .fillna(0, [*_COUNT_COLUMNS, "wave"])
        .withColumn("hold_reason", coalesce("hold_reason", "reason"))
        .withColumn("action", action)
        .selectExpr(
            *MOVE_KEY,
            "source_workspace_id",
            TARGET_WORKSPACE_COLUMN,
            "item_type",
            "display_name",
            "source.description",
            "source.item_path AS source_path",
            "action",
            "hold_reason",
            "untranslated",
            "IF(action = 'hold', target_item_id, item_id) AS target_item_id",
            "IF(action = 'create', source.directory, NULL) AS target_folder",
            *(
                f"IF(action = 'hold', NULL, {name}) AS {name}"
                for name in ["wave", *_COUNT_COLUMNS]
            ),
        )
    )


def _with_folders(out: Output, changes: DataFrame, tree: DataFrame) -> DataFrame:
    """Publish the missing folders for new items and add each target folder's ``folder_id``."""
    required_paths = changes.withColumn("item_path", concat("target_folder", lit("/")))
    folder_id = coalesce("folder_id", derived_uuid(*FOLDER_PATH_KEY))
    folders = materialize(
        plan_folders(required_paths, tree).withColumn("folder_id", folder_id)
    )
    publish_new_folders(out, folders)
    folder_ids = folders.selectExpr(
        "workspace_id", "folder_path AS target_folder", "folder_id"
    )
    has_folder = isnotnull("target_folder")
    items_in_folders = lookup(
        changes.filter(has_folder), folder_ids, ["workspace_id", "target_folder"]
    )
    return items_in_folders.unionByName(
        changes.filter(~has_folder), allowMissingColumns=True
    )


def stage_promotion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    chain: str | None = None,
    stage: str | None = None,
    items: Sequence[str] | None = None,
    service_root: str = reports.SERVICE_ROOT,
) -> DataFrame:
    """Promote each release stage to the next, using the target's values, IDs and models.

    Filter by ``chain`` and source ``stage`` (name or ID), and by ``items`` (``name.Type``).
    Publishes ``promotions``, with held-back items flagged, ``folders_to_create`` and
    ``shortcut_plan``, and maintains ``deployed_items`` and ``shortcuts``. Missing stores are
    created, but their data is not copied.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    chains = select_chains(estate.tenant_objects, chain)
    tree, references = run_concurrently(
        spark,
        partial(folder_tree, estate.folders),
        partial(StageReferences, chains, estate.workspaces, estate.catalog_items),
    )
    deployable = references.items.filter(
        col("item_type").isin(*item_types.DEPLOYABLE_TYPES)
    )
    payloads = CurrentPayloads(estate.item_definitions, deployable)

    items_with_paths = with_item_paths(deduplicate_by_name(deployable), tree)
    items_with_paths = items_with_paths.select(
        *ITEM_NAME_KEY, "item_id", "item_path", "directory", "description"
    )
    scanned_items = materialize(
        promoted_files.inspect_items(items_with_paths, payloads, references)
    )
    path_bound_reports = scanned_items.filter("model_name IS NOT NULL")
    connected_reports = promoted_files.connect_reports(
        path_bound_reports, scanned_items, estate.workspaces, service_root
    )
    connected_reports = materialize(connected_reports)
    inspected_items = scanned_items.filter("model_name IS NULL").union(
        connected_reports
    )
    moves = materialize(
        find_candidate_moves(
            select_promotion_pairs(chains, stage), inspected_items, items
        )
    )
    eligible_moves = moves.filter("hold_reason IS NULL")

    current_values = inspected_items.select("item_id", "values")
    target_values = resolve_target_values(
        eligible_moves, current_values, estate.parameter_values, references
    )
    drafts = materialize(
        build_drafts(eligible_moves, target_values, inspected_items, references)
    )
    release(scanned_items, connected_reports)

    new_items = eligible_moves.filter("target_item_id IS NULL").withColumnRenamed(
        TARGET_WORKSPACE_COLUMN, "workspace_id"
    )
    planned_items = new_items.select(*ITEM_NAME_KEY, "item_id")
    mentions = drafts.select(
        *MOVE_KEY, TARGET_WORKSPACE_COLUMN, "item_id", inline("mentions")
    )
    resolved_refs = materialize(references.resolve(mentions, planned_items))
    plan = plan_promotion(moves, drafts, assign_waves(resolved_refs, planned_items))
    plan = out.publish("promotions", plan, col("action") == "hold")

    upserts = plan.filter("action IN ('create', 'update')").withColumnsRenamed(
        {TARGET_WORKSPACE_COLUMN: "workspace_id", "target_item_id": "item_id"}
    )

    def upsert_items() -> None:
        store = DeployedItems(estate, out)
        # A new store shuffles the payloads of all items anyway, and Spark reuses that shuffle.
        source_payloads = (
            CurrentPayloads(estate.item_definitions) if store.is_new else payloads
        )

        def attach_definitions(changes: DataFrame) -> DataFrame:
            return promoted_files.with_definitions(
                with_drafts(changes, drafts, resolved_refs), source_payloads
            )

        store.upsert(
            _with_folders(out, upserts.select(*MOVE_KEY, *_CHANGE_COLUMNS), tree),
            attach_definitions,
        )

    def save_shortcuts() -> None:
        created_items = upserts.filter("action = 'create'").select(
            *ITEM_NAME_KEY, "item_id"
        )
        lakehouses = plan.filter("item_type = 'Lakehouse' AND action != 'hold'")
        promote_shortcuts(
            out,
            lakehouses,
            estate.catalog_items.unionByName(created_items, True),
            "keep",
        )

    run_concurrently(spark, upsert_items, save_shortcuts)
    release(moves, drafts, resolved_refs)
    return plan
