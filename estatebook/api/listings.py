"""Ingest paginated item listings into an entries table, a current catalog and a change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import StructType

from estatebook.api import pages as paging
from estatebook.api.ledger import PaginationStateStore
from estatebook.functions import json
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import last_per_key, with_previous
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.sources.tables import BatchTable

PAGED_DATASETS = ("items", "pools", "legacy_dataflows")

_ITEM_KEY = ("workspace_id", "item_id")
_ITEM_ATTRIBUTES = ("item_type", "display_name", "description", "folder_id")
_LISTING_ORDER = ("listed_at", "request_id")
_OBSERVATION_ORDER = (*_LISTING_ORDER, "list_pos")
_OBSERVATION_SCHEMA = """
    workspace_id string, item_id string, item_type string, display_name string, description string,
    folder_id string, listed_at timestamp_ntz, request_id string, list_pos bigint
"""
_CHANGE_TYPE_COLUMNS = {
    "renamed": "display_name",
    "moved": "folder_id",
    "described": "description",
}


def item_fields(entry: Column) -> list[Column]:
    """Extract the catalog columns from an item listing entry."""
    return json.get_strings(
        entry,
        item_id="$.id",
        item_type="$.type",
        display_name="$.displayName",
        description="$.description",
        folder_id="$.folderId",
    )


def mentions(pages: DataFrame) -> DataFrame:
    """Return an observation per listed item, plus a null-``item_id`` marker per complete listing."""
    entries = paging.entries(pages).filter("item_id IS NOT NULL")
    return entries.unionByName(
        paging.get_completed_requests(pages), allowMissingColumns=True
    )


def get_current_items(latest_observations: DataFrame) -> DataFrame:
    """Build the catalog from the latest observation (see `mentions`) of each item and workspace.

    Each item takes its values from its latest observation, and is treated as deleted if its
    workspace has a newer complete listing. Only the latest observations are used, so applying
    listings is idempotent and order-independent.
    """
    sort_key = struct(*_LISTING_ORDER)
    markers = latest_observations.filter("item_id IS NULL").select(
        "workspace_id", sort_key.alias("complete")
    )
    return (
        lookup(
            latest_observations.filter("item_id IS NOT NULL"), markers, "workspace_id"
        )
        .filter(isnull("complete") | (sort_key >= col("complete")))
        .select(*_ITEM_KEY, *_ITEM_ATTRIBUTES)
    )


def build_merged_catalog(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the current items after applying all logged listings, for jobs with no stored catalog."""
    observations = mentions(paging.read_pages(responses, "items", item_fields))
    observations = observations.unionByName(
        items.select(*_ITEM_KEY, *_ITEM_ATTRIBUTES), allowMissingColumns=True
    )
    return get_current_items(last_per_key(observations, _ITEM_KEY, _OBSERVATION_ORDER))


def read_stored_catalog(out: Output) -> DataFrame:
    """Read the catalog that `catalog_merge` maintains in the given output."""
    return get_current_items(BatchTable.open(out, "catalog").read())


def diff_listings(pages: DataFrame) -> DataFrame:
    """Return the item changes between consecutive complete listings of each workspace."""
    listing_pairs = with_previous(
        paging.get_completed_requests(pages),
        ["workspace_id"],
        _LISTING_ORDER,
        ["request_id"],
    )
    diff_sides = listing_pairs.select(
        struct("request_id", "workspace_id", "listed_at").alias("later"),
        posexplode(array("previous.request_id", "request_id")).alias(
            "side", "request_id"
        ),
    )
    entries = paging.entries(
        lookup(pages, diff_sides, "request_id", "inner"), "later", "side"
    )
    observation = struct("list_pos", *_CHANGE_TYPE_COLUMNS.values())
    item_versions = (
        entries.filter("item_id IS NOT NULL")
        .groupBy("item_id", "later")
        .agg(
            F.max(when(col("side") == 0, observation)).alias("old"),
            F.max(when(col("side") == 1, observation)).alias("new"),
        )
    )

    def build_change(name: str, column: str) -> Column:
        return struct(
            lit(name).alias("change"),
            col(f"old.{column}").alias("old_value"),
            col(f"new.{column}").alias("new_value"),
        )

    updates = array(
        *(build_change(name, column) for name, column in _CHANGE_TYPE_COLUMNS.items())
    )
    changes = (
        when(isnull("old"), array(build_change("created", "display_name")))
        .when(isnull("new"), array(build_change("deleted", "display_name")))
        .otherwise(
            F.filter(
                updates,
                lambda update: ~update["old_value"].eqNullSafe(update["new_value"]),
            )
        )
    )
    return item_versions.select("later.*", "item_id", inline(changes)).select(
        "request_id",
        "item_id",
        "change",
        "workspace_id",
        "listed_at",
        "old_value",
        "new_value",
    )


def _parse_item_pages(responses: DataFrame) -> DataFrame:
    return paging.parse_pages(responses, ["items"], item_fields)


def item_listing_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten landed item listing pages into a table of entries in list order.

    Publishes ``item_entries`` and quarantines each invalid page with its ``call_no`` and reason.
    """
    parsed = _parse_item_pages(Estate(spark, source).api_responses)
    pages = paging.chain_blocks(materialize(paging.chain_within_blocks(parsed)))
    rows = pages.select(
        "*",
        posexplode_outer(when(col("is_read"), col("entries"))).alias("place", "entry"),
    )
    rows = rows.filter("place IS NOT NULL OR problem IS NOT NULL").selectExpr(
        *paging.ENTRY_COLUMNS, "call_no", "problem"
    )
    return Output(spark, output).publish_valid("item_entries", rows).drop("call_no")


def listing_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Classify each paginated request's listing as complete, partial or failed."""
    responses = Estate(spark, source).api_responses
    pages = paging.chain_pages(paging.parse_pages(responses, PAGED_DATASETS))
    is_read = col("is_read")
    outcome = (
        when(bool_or(is_read & ~col("continues")), "complete")
        .when(bool_or(is_read), "partial")
        .otherwise("failed")
    )
    return pages.groupBy(*paging.REQUEST_KEY).agg(
        outcome.alias("outcome"),
        count_if(is_read).cast("int").alias("pages_read"),
        count_if(~is_read).cast("int").alias("pages_unused"),
        F.sum(when(is_read, col("entry_count")).otherwise(0)).alias("entries"),
    )


def catalog_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge listings into the catalog. Only complete listings can delete items.

    Upserts into ``catalog``, which is seeded from ``catalog_items`` and read by
    `read_stored_catalog`. The source may contain the full log or a single batch. Only new pages are
    parsed and only their observations are written, with deletes and upserts in the same commit.
    Returns each remaining item, marked ``inserted``, ``updated`` or ``unchanged`` relative to the
    initial catalog.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    initial_items = estate.catalog_items.select(*_ITEM_KEY, *_ITEM_ATTRIBUTES)
    responses = estate.api_responses.filter("dataset = 'items'")
    state_store = PaginationStateStore(
        out, "catalog", _parse_item_pages(responses).schema
    )
    catalog = BatchTable(
        out,
        "catalog",
        StructType.fromDDL(_OBSERVATION_SCHEMA),
        _ITEM_KEY,
        _OBSERVATION_ORDER,
    )

    def merge_pages(pages: DataFrame) -> None:
        updates = mentions(pages)
        updates = (
            updates.unionByName(initial_items, allowMissingColumns=True)
            if catalog.is_new()
            else updates
        )
        catalog.add(last_per_key(updates, _ITEM_KEY, _OBSERVATION_ORDER))

    state_store.deliver(_parse_item_pages(state_store.unseen(responses)), merge_pages)

    attributes = struct(*_ITEM_ATTRIBUTES)
    merge_result = (
        when(isnull("initial"), "inserted")
        .when(attributes == col("initial"), "unchanged")
        .otherwise("updated")
    )
    baseline = initial_items.distinct().select(*_ITEM_KEY, attributes.alias("initial"))
    joined = get_current_items(catalog.read()).join(baseline, list(_ITEM_KEY), "left")
    return joined.select(
        *_ITEM_KEY, *_ITEM_ATTRIBUTES, merge_result.alias("merge_result")
    )


def catalog_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Build an audit trail of item creations, deletions, renames, moves and description changes."""
    responses = Estate(spark, source).api_responses
    return diff_listings(paging.read_pages(responses, "items", item_fields))
