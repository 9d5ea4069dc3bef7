"""Restore deleted items and update their dependents with the new IDs the service assigns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from estatebook import item_types
from estatebook.api.listings import build_merged_catalog
from estatebook.catalog.folders import folder_tree
from estatebook.catalog.items import (
    ITEM_NAME_KEY,
    LIST_ORDER,
    deduplicate_items,
    with_item_paths,
)
from estatebook.definitions import backups, fetches
from estatebook.functions.identifiers import derived_uuid
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.plans.store import DeployedItems
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

_IS_RESTORED = "action = 'restore'"


def find_deleted_items(listed_items: DataFrame, current_items: DataFrame) -> DataFrame:
    """Return the deduplicated listed items that no longer exist in their workspace.

    SQL endpoints are excluded because they share the lifecycle of their store.
    """
    items = deduplicate_items(
        listed_items.filter(col("item_type") != item_types.SQL_ENDPOINT_TYPE)
    )
    deleted_items = items.join(current_items, ["workspace_id", "item_id"], "left_anti")
    return deleted_items.select(*ITEM_NAME_KEY, *LIST_ORDER, "folder_id")


def plan_restorations(
    deleted_items: DataFrame, current_items: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Add ``action``, ``new_item_id`` and a ``dependents`` count to deleted items joined to backups.

    If several restorable items share a name, only the first one listed is restored.
    """
    existing_names = current_items.select(
        *ITEM_NAME_KEY, lit(True).alias("is_taken")
    ).distinct()
    first_id = F.min(struct(*LIST_ORDER))["item_id"].alias("first_id")
    first_per_name = (
        deleted_items.filter("backup_at IS NOT NULL")
        .groupBy(*ITEM_NAME_KEY)
        .agg(first_id)
    )
    action = (
        when(isnull("display_name"), "unnamed")
        .when(col("is_taken"), "name_taken")
        .when(isnull("backup_at"), "no_backup")
        .when(col("first_id") != col("item_id"), "duplicate")
        .otherwise("restore")
    )
    new_id = when(expr(_IS_RESTORED), derived_uuid(lit("restored"), "item_id"))
    return (
        lookup(
            lookup(deleted_items, existing_names, ITEM_NAME_KEY),
            first_per_name,
            ITEM_NAME_KEY,
        )
        .join(dependencies.groupBy("item_id").count(), "item_id", "left")
        .select(
            *deleted_items.columns,
            action.alias("action"),
            zeroifnull("count").alias("dependents"),
        )
        .withColumn("new_item_id", new_id)
    )


def _find_dependents(mentions: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(item_id, dependent_id)`` for each reference in ``ids`` to one of the ``items``."""
    pairs = mentions.selectExpr("explode(ids)", "item_id").toDF(
        "item_id", "dependent_id"
    )
    return lookup(pairs, items.select("item_id"), "item_id", "left_semi")


def _restore_items(
    store: DeployedItems, restored_items: DataFrame, dependencies: DataFrame
) -> None:
    """Upsert the restored items into the store and remap all references to their new IDs."""
    id_mapping = restored_items.select("item_id", "new_item_id")

    def with_id_maps(changes: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
        # Each map contains only the IDs referenced by a single definition.
        id_maps = lookup(pairs, id_mapping, "item_id", "inner").groupBy("dependent_id")
        id_maps = id_maps.agg(
            map_from_entries(collect_list(struct(*id_mapping.columns)))
        )
        return changes.join(id_maps.toDF("item_id", "new_ids"), "item_id", how)

    new_items = with_id_maps(
        restored_items, _find_dependents(restored_items, restored_items), "left"
    ).selectExpr(
        *ITEM_NAME_KEY,
        "new_item_id AS item_id",
        "item_id AS replaces_id",
        "item_path AS source_path",
        "nvl2(directory, folder_id, NULL) AS folder_id",
        "directory AS target_folder",
        "new_ids",
        "definition_files",
    )
    dependents = store.items.select(
        *ITEM_NAME_KEY, "item_id", "source_path", "folder_id", "target_folder"
    )
    dependents = materialize(with_id_maps(dependents, dependencies, "inner"))
    dependents = dependents.join(store.definitions_of(dependents), "item_id")
    remapped_files = backups.remap_ids(col("definition_files"), col("new_ids"))
    changes = materialize(
        new_items.unionByName(dependents, True).withColumn(
            "definition_files", remapped_files
        )
    )
    payloads = changes.select("item_id", "definition_files")
    store.upsert(
        changes.drop("definition_files"), lambda df: df.join(payloads, "item_id")
    )


def restore_deleted_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    items: Sequence[str] | None = None,
) -> DataFrame:
    """Restore deleted items from their latest valid backup and update dependents with the new IDs.

    An item counts as deleted if it is missing from a later complete listing. ``items`` selects what
    to restore by ID or ``name.Type`` (default: all). Publishes ``restorations``, with unrestorable
    items flagged, and their ``broken_dependents``. Maintains ``deployed_items``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    current_items = materialize(
        build_merged_catalog(estate.catalog_items, estate.api_responses)
    )
    deleted_items = find_deleted_items(estate.catalog_items, current_items)
    definitions = estate.item_definitions
    if items is not None:
        qualified_name = concat("display_name", lit("."), "item_type")
        deleted_items = deleted_items.filter(
            col("item_id").isin(list(items)) | qualified_name.isin(list(items))
        )
    deleted_items = materialize(
        with_item_paths(deleted_items, folder_tree(estate.folders))
    )

    latest_backups = backups.get_latest_valid_backups(
        definitions, fetches.get_fetch_keys(definitions, deleted_items)
    )
    deleted_items = materialize(deleted_items.join(latest_backups, "item_id", "left"))
    dependencies = materialize(
        _find_dependents(
            backups.extract_referenced_ids(
                fetches.get_latest_fetches(definitions, current_items)
            ),
            deleted_items,
        )
    )
    plan = plan_restorations(deleted_items, current_items, dependencies).select(
        "item_id",
        *ITEM_NAME_KEY,
        "folder_path",
        *backups.BACKUP_COLUMNS,
        "action",
        "new_item_id",
        "dependents",
    )
    plan = out.publish("restorations", plan, ~expr(_IS_RESTORED))
    unrestorable_items = plan.filter(~expr(_IS_RESTORED)).select("item_id", "action")
    out.publish(
        "broken_dependents",
        lookup(dependencies, unrestorable_items, "item_id", "inner"),
    )

    catalog = first_per_key(current_items, ["item_id"], ["workspace_id"]).withColumn(
        "list_pos", lit(0)
    )
    restored_items = deleted_items.join(
        plan.filter(_IS_RESTORED).select("item_id", "new_item_id"), "item_id"
    )
    _restore_items(DeployedItems(estate, out, catalog), restored_items, dependencies)
    return plan
