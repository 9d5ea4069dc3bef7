"""Assemble paginated listings incrementally as their pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estatebook.api import pages as paging
from estatebook.api.ledger import PaginationStateStore
from estatebook.api.listings import item_fields
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.tables import BatchTable
from estatebook.streaming.running import FILES_PER_BATCH, cached, run

_ENTRY_SCHEMA = """
    request_id string, list_pos bigint, workspace_id string, item_id string, item_type string,
    display_name string
"""


def stream_item_listings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Assemble item listings continuously, emitting a page once all earlier pages have arrived.

    Appends to ``listed_items``. Pagination state is kept in ``listing_requests`` and
    ``listing_waiting_pages``.
    """
    out = Output(spark, output)
    responses = Estate(spark, source).stream("api_responses", files_per_batch)
    page_stream = paging.parse_pages(
        responses, ["items"], lambda entry: item_fields(entry)[:3]
    )
    state_store = PaginationStateStore(out, "listing", page_stream.schema)
    entries_table = BatchTable(out, "listed_items", StructType.fromDDL(_ENTRY_SCHEMA))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def emit_pages(pages: DataFrame) -> None:
            entries_table.add(paging.entries(pages), batch_id)

        with cached(batch_df):
            state_store.deliver(batch_df, emit_pages, batch_id)

    run(
        page_stream.writeStream.foreachBatch(write_batch), out, "listed_items", interval
    )
    return entries_table.read()
