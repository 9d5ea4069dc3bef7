"""The store of deployed items, which deployments, promotions and restores are merged into.

Like the working `copies` of narrow tables, it syncs with each new landing and keeps local changes
only while the data they replaced is unchanged. Because it holds payloads, the three-way comparison
uses only narrow columns, and a run writes only the items changed by that run or by the landing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from estatebook.catalog.items import (
    ITEM_NAME_KEY,
    deduplicate_items,
    deduplicate_by_name,
)
from estatebook.definitions import fetches
from estatebook.functions.evaluation import evaluate_once
from estatebook.functions.identifiers import derived_uuid
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import has_matching_row, materialize
from estatebook.sources.tables import BatchTable

# ``digest`` is set for local definitions, i.e. those deployed to the store. ``fetched_at`` identifies
# the landed fetch that the definition came from or replaces. ``replaces_id`` is the id of the
# deleted item that this one replaces.
_SCHEMA = """
    workspace_id string, item_type string, display_name string, existing_id string, item_id string,
    outcome string, source_path string, folder_id string, target_folder string, replaces_id string,
    fetched_at timestamp_ntz, digest string, is_deleted boolean, file_count int,
    definition_files array<struct<file_path string, payload string, payload_type string>>
"""
_CATALOG_COLUMNS = (*ITEM_NAME_KEY, "existing_id", "folder_id")
_ORIGIN_COLUMNS = ("folder_id", "target_folder", "replaces_id")
_DEPLOYMENT_COLUMNS = ("source_path", "target_folder", "replaces_id", "digest")


def new_item_id(workspace_col: str = "workspace_id") -> Column:
    """Derive a deterministic id for a new item from its workspace, type and name."""
    return derived_uuid(workspace_col, "item_type", "display_name")


class DeployedItems:
    """The ``deployed_items`` `BatchTable`: the landed ``catalog`` with its latest definitions,
    overlaid with locally deployed definitions and new items that have not landed yet.

    Every run after the first publishes ``settled_deployments``: those superseded by its landing,
    marked ``landed``, or flagged as ``overruled`` by a different definition, a rename or a deletion.

    Attributes:
        items: The items in the store as of this landing, without their definitions.
        is_new: Whether nothing has been stored yet, in which case `upsert` loads all current definitions.
    """

    def __init__(self, estate: Estate, out: Output, catalog: DataFrame | None = None):
        self._definitions = estate.item_definitions
        self._out = out
        self._table = BatchTable(
            out, "deployed_items", StructType.fromDDL(_SCHEMA), ["item_id"]
        )
        self.is_new = self._table.is_new()
        catalog_items = deduplicate_items(
            estate.catalog_items if catalog is None else catalog
        ).selectExpr(
            *ITEM_NAME_KEY, "item_id", "list_pos", "folder_id", "item_id AS existing_id"
        )
        latest_fetches = self._definitions.groupBy("item_id").agg(
            F.max("fetched_at").alias("fetched_at")
        )
        landed = catalog_items.join(latest_fetches, "item_id", "left")
        if self.is_new:
            null_columns = (f"string(NULL) AS {name}" for name in _DEPLOYMENT_COLUMNS)
            self._merged = landed.selectExpr(
                "*", *null_columns, "false is_deleted", "true is_stale"
            )
        else:
            stored = self._table.read().drop("definition_files")
            self._merged = materialize(
                reconcile_with_landing(stored, landed, self._definitions)
            )
        self.items = self._merged.filter("NOT is_deleted")

    def upsert(
        self, changes: DataFrame, attach_files: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply one change per ``item_id`` and sync with the landing in a single commit.

        Each change identifies its item and has a ``source_path``, ``folder_id``, ``target_folder``
        and optional ``replaces_id``. ``attach_files`` adds the ``definition_files``. It is called
        last so that payloads are shuffled only once. Existing items keep their folder.
        Returns the updated store.
        """
        if "replaces_id" not in changes.columns:
            changes = changes.withColumn("replaces_id", lit(None).cast("string"))
        origin = struct(*_ORIGIN_COLUMNS)
        existing = self.items.select(
            "item_id",
            "existing_id",
            "fetched_at",
            "is_stale",
            "digest",
            origin.alias("known"),
        )
        resolved_origin = {
            name: coalesce("known", origin)[name] for name in _ORIGIN_COLUMNS
        }
        digest = sha2(to_json(struct("source_path", "definition_files")), 256)
        upserts = (
            attach_files(
                changes.join(existing, "item_id", "left").withColumns(resolved_origin)
            )
            .withColumnRenamed("digest", "stored_digest")
            .withColumn("digest", evaluate_once(digest))
            .filter("is_stale OR digest IS DISTINCT FROM stored_digest")
            .withColumn("is_deleted", lit(False))
        )
        if self.is_new or has_matching_row(self._merged, "is_stale"):
            upserts = upserts.unionByName(
                self._caught_up(changes), allowMissingColumns=True
            )
        outcome = expr(
            "nvl2(digest, nvl2(existing_id, 'updated', 'created'), 'untouched')"
        )
        file_count = zeroifnull(array_size("definition_files"))
        if not self.is_new:
            self._out.publish(
                "settled_deployments", self._settled(), col("state") == "overruled"
            )
        self._table.add(
            upserts.withColumns({"outcome": outcome, "file_count": file_count})
        )
        return self._table.read()

    def definitions_of(self, requested_items: DataFrame) -> DataFrame:
        """Return ``(item_id, definition_files)`` for the requested items that have a definition."""
        items = self.items.join(requested_items, "item_id", "left_semi")
        landed = fetches.get_latest_fetches(
            self._definitions, items.filter("digest IS NULL")
        )
        local = self._table.read(
            matching=items.filter("digest IS NOT NULL").select("item_id")
        )
        return _get_latest_files(landed).union(
            local.select("item_id", "definition_files")
        )

    def _settled(self) -> DataFrame:
        """Return the ``state`` of each superseded local definition and the item's ``landed_id``.

        A created item counts as landed once it is in the catalog, unless its fetched files differ.
        """
        superseded = self._merged.filter("has_given_way")
        item_keys = superseded.select(*ITEM_NAME_KEY, "item_id", "landed_id")
        if item_keys.isEmpty():
            return item_keys.withColumn("state", lit("landed"))
        files = arrays_zip("definition_files.file_path", "definition_files.payload")
        content_hash = sha2(to_json(sort_array(files)), 256)
        local = self._table.read(matching=item_keys.select("item_id")).select(
            "item_id", content_hash
        )
        landed = fetches.get_latest_fetches(
            self._definitions, item_keys.selectExpr("landed_id AS item_id")
        )
        landed = (
            landed.select("item_id", content_hash)
            .distinct()
            .toDF("landed_id", "theirs")
        )
        is_landed = "own = theirs OR landed_id != item_id AND theirs IS NULL"
        with_hashes = lookup(
            item_keys.join(local.toDF("item_id", "own"), "item_id"), landed, "landed_id"
        )
        return with_hashes.selectExpr(
            *item_keys.columns, f"IF({is_landed}, 'landed', 'overruled') state"
        )

    def _caught_up(self, changes: DataFrame) -> DataFrame:
        """Return the stale items that are not in ``changes``, with their current definitions."""
        stale = self._merged.filter("is_stale").join(changes, "item_id", "left_anti")
        files = (
            _get_latest_files(self._definitions)
            if self.is_new
            else self.definitions_of(stale)
        )
        return fetches.join_payloads(stale, files, ["item_id"])


def reconcile_with_landing(
    stored: DataFrame, landed: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return the target state of every stored or landed item, and whether its stored row ``is_stale``.

    Names and folders always come from the landing. A local definition is superseded once the item is
    renamed or its landed files change, even if they now match that definition. An item ``is_deleted``
    if it was removed from the catalog, or was created locally and a new item with its name has landed.
    """
    replaced_ids = stored.selectExpr("replaces_id AS item_id").dropna()
    sides = {
        "stored": stored,
        "landed": landed.join(replaced_ids, "item_id", "left_anti"),
    }
    stored, landed = (
        sides[side].select("item_id", struct("*").alias(side)) for side in sides
    )
    joined = materialize(stored.join(landed, "item_id", "full"))

    def columns_match(*names: str) -> Column:
        return expr(" AND ".join(f"stored.{name} <=> landed.{name}" for name in names))

    is_stored_only = isnull("landed")
    keep_stored = is_stored_only | columns_match(*ITEM_NAME_KEY) & (
        columns_match("fetched_at") | isnotnull("is_refetched")
    )
    is_deleted = is_stored_only & (isnotnull("existing_id") | isnotnull("twin_id"))
    fetched_at = when(keep_stored, col("stored.fetched_at")).otherwise(
        col("landed.fetched_at")
    )
    new_items = joined.filter("stored IS NULL").select("landed.*")
    new_ids_by_name = deduplicate_by_name(new_items).selectExpr(
        *ITEM_NAME_KEY, "item_id AS twin_id"
    )
    catalog_exprs = (
        f"nvl2(landed, landed.{name}, stored.{name}) AS {name}"
        for name in _CATALOG_COLUMNS
    )
    enriched = joined.selectExpr("*", *catalog_exprs).join(
        _find_unchanged_refetches(joined, definitions), "item_id", "left"
    )
    return lookup(enriched, new_ids_by_name, ITEM_NAME_KEY).select(
        "item_id",
        *_CATALOG_COLUMNS,
        "landed.list_pos",
        *(
            when(keep_stored, col("stored")[name]).alias(name)
            for name in _DEPLOYMENT_COLUMNS
        ),
        fetched_at.alias("fetched_at"),
        is_deleted.alias("is_deleted"),
        when(is_stored_only, is_deleted)
        .otherwise(~(keep_stored & columns_match(*_CATALOG_COLUMNS)))
        .alias("is_stale"),
        (isnotnull("stored.digest") & (is_deleted | ~keep_stored)).alias(
            "has_given_way"
        ),
        expr(
            "coalesce(landed.item_id, IF(existing_id IS NULL, twin_id, NULL)) AS landed_id"
        ),
    )


def _find_unchanged_refetches(joined: DataFrame, definitions: DataFrame) -> DataFrame:
    """Find items whose newer fetch has the same files as the fetch recorded in the store."""
    fetch_times = joined.filter("stored.fetched_at != landed.fetched_at").selectExpr(
        "item_id", "explode(array(stored.fetched_at, landed.fetched_at)) AS fetched_at"
    )
    fetch_keys = definitions.drop("definition_files").join(
        fetch_times, fetches.FETCH_KEY, "left_semi"
    )
    digest = sha2(to_json(struct("definition_files")), 256).alias("digest")
    is_unchanged = "min(fetched_at) < max(fetched_at) AND min(digest) = max(digest) AS is_refetched"
    digests = fetches.filter_by_keys(definitions, fetch_keys).select(
        *fetches.FETCH_KEY, digest
    )
    return digests.groupBy("item_id").agg(expr(is_unchanged)).filter("is_refetched")


def _get_latest_files(definitions: DataFrame) -> DataFrame:
    return fetches.get_latest_per_item(definitions).select(
        "item_id", "definition_files"
    )
