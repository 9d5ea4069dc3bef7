"""Assemble paginated API listings.

A request's pages are read in order, starting at call 0. Reading stops before the first missing or
invalid page, or after the first page with no continuation token. Pages read up to then are kept.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    first,
    isnull,
    posexplode,
    row_number,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from estatebook.api.responses import parse_calls
from estatebook.functions import json
from estatebook.operators.joins import lookup
from estatebook.operators.nesting import flatten
from estatebook.operators.ranking import first_per_key, last_per_key
from estatebook.sources.scratch import has_matching_row, materialize

REQUEST_KEY = ("dataset", "request_id")

# Entry columns to select after exploding a page's ``entries`` as ``(place, entry)``.
ENTRY_COLUMNS = (
    "request_id",
    "first_pos + place AS list_pos",
    "workspace_id",
    "listed_at",
    "entry.*",
)

# Maximum number of pages of a single request in one window partition.
PAGES_PER_BLOCK = 1024

EntryFieldExtractor = Callable[[Column], list[Column]]


def parse_pages(
    responses: DataFrame,
    datasets: Sequence[str],
    fields: EntryFieldExtractor | None = None,
) -> DataFrame:
    """Return one row per ingested page, with ``problem``, ``continues`` and ``entry_count``.

    ``fields`` extracts named columns from one element of the page's ``value`` array. If provided,
    the result also includes an ``entries`` array. The raw response body is dropped.
    """
    error_reason = (
        when(~col("ok"), "call_failed")
        .when(isnull("body"), "no_body")
        .when(isnull("document"), "malformed_body")
    )
    token = try_variant_get("document", "$.continuationToken", "string")
    pages = parse_calls(responses, *datasets).select(
        *REQUEST_KEY,
        "call_no",
        "workspace_id",
        col("requested_at").alias("listed_at"),
        error_reason.alias("problem"),
        (token != "").eqNullSafe(True).alias("continues"),
        json.get_array("document", "$.value").alias("entries"),
    )
    pages = pages.withColumn("entry_count", zeroifnull(array_size("entries")))
    if fields is None:
        return pages.drop("entries")
    return pages.withColumn(
        "entries", transform("entries", lambda e: struct(*fields(e)))
    )


def chain_pages(pages: DataFrame, pages_per_block: int = PAGES_PER_BLOCK) -> DataFrame:
    """Deduplicate parsed pages and add ``is_read`` and the starting list offset ``first_pos``.

    Pages marked ``is_read`` inherit ``workspace_id`` and ``listed_at`` from page 0. To avoid skew
    from very long requests, pages are chained within blocks of consecutive call numbers, and the
    blocks are then linked through their last pages. This takes an extra scan of the call numbers.
    If that is expensive, materialize the pages between the two steps.
    """
    chained = chain_within_blocks(pages, pages_per_block)
    if has_matching_row(pages, f"call_no >= {pages_per_block}"):
        return _propagate_block_offsets(chained, pages_per_block)
    return chained


def chain_blocks(stored: DataFrame) -> DataFrame:
    """Run the second step of `chain_pages` on the materialized result of `chain_within_blocks`."""
    return (
        _propagate_block_offsets(stored, PAGES_PER_BLOCK)
        if has_matching_row(stored, "block > 0")
        else stored
    )


def read_pages(
    responses: DataFrame, dataset: str, fields: EntryFieldExtractor
) -> DataFrame:
    """Return the dataset's pages marked ``is_read``, materialized for reuse."""
    pages = chain_within_blocks(parse_pages(responses, [dataset], fields))
    return chain_blocks(materialize(pages.filter("is_read"))).filter("is_read")


def entries(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode ``is_read`` pages into one row per entry; ``list_pos`` counts from 0 across pages."""
    exploded = pages.filter("is_read").select(
        "*", posexplode("entries").alias("place", "entry")
    )
    return exploded.selectExpr(*ENTRY_COLUMNS, *page_columns)


def get_latest_entries(
    responses: DataFrame, dataset: str, fields: EntryFieldExtractor
) -> DataFrame:
    """Return the `entries` of each workspace's latest request with at least one readable page."""
    pages = read_pages(responses, dataset, fields)
    latest = last_per_key(
        pages.filter("call_no = 0"), ["workspace_id"], ["listed_at", "request_id"]
    )
    return entries(
        lookup(pages, latest.select("request_id"), "request_id", "left_semi")
    )


def get_latest_listing(responses: DataFrame, dataset: str, schema: str) -> DataFrame:
    """Return `get_latest_entries` for a paginated dataset, parsed with ``schema`` and flattened.

    Nested fields are named by their path. Values that cannot be cast to their type become null.
    """
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def extract_fields(entry: Column) -> list[Column]:
        return [
            try_variant_get(entry, f"$['{name}']", types[name]).alias(name)
            for name in types
        ]

    return flatten(get_latest_entries(responses, dataset, extract_fields))


def get_completed_requests(pages: DataFrame) -> DataFrame:
    """Return ``(request_id, workspace_id, listed_at)`` for requests read to their last page."""
    last_pages = pages.filter("is_read AND NOT continues")
    return last_pages.select("request_id", "workspace_id", "listed_at")


def chain_within_blocks(
    pages: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Chain pages within each ``block``, treating the block as the start of the request."""
    block_window = Window.partitionBy(*REQUEST_KEY, "block").orderBy("call_no")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_reachable = count_if("continues").over(preceding) == expr(
        f"call_no % {pages_per_block}"
    )
    return (
        first_per_key(pages, [*REQUEST_KEY, "call_no"], ["call_no"])
        .selectExpr("*", f"floor(call_no / {pages_per_block}) AS block")
        .withColumns(
            {
                "is_read": is_reachable & expr("call_no >= 0 AND problem IS NULL"),
                "first_pos": zeroifnull(F.sum("entry_count").over(preceding)),
                "workspace_id": first("workspace_id").over(block_window),
                "listed_at": first("listed_at").over(block_window),
            }
        )
    )


def _propagate_block_offsets(pages: DataFrame, pages_per_block: int) -> DataFrame:
    """Propagate entry offsets, read status and request metadata across contiguous full blocks."""
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("block")
    is_block_end = col("call_no") % pages_per_block == pages_per_block - 1
    block_offsets = pages.filter(
        is_block_end & col("is_read") & col("continues")
    ).select(
        *REQUEST_KEY,
        (col("block") + 1).alias("block"),
        (row_number().over(request_window) == col("block") + 1).alias("run_unbroken"),
        F.sum(col("first_pos") + col("entry_count"))
        .over(request_window)
        .alias("run_entries"),
        first("workspace_id").over(request_window).alias("run_workspace_id"),
        first("listed_at").over(request_window).alias("run_listed_at"),
    )
    chained = pages.join(block_offsets, [*REQUEST_KEY, "block"], "left").withColumns(
        {
            "is_read": col("is_read") & coalesce("run_unbroken", col("block") == 0),
            "first_pos": col("first_pos") + zeroifnull("run_entries"),
            "workspace_id": coalesce("run_workspace_id", "workspace_id"),
            "listed_at": coalesce("run_listed_at", "listed_at"),
        }
    )
    return chained.select(*pages.columns)
