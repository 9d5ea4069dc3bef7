"""Assemble paginated listings across batches, handling duplicate, late and out-of-order pages.

Pending pages are buffered in a table rather than in streaming state. This lets each batch reuse the
page chaining logic of a full log read, and a request's pending pages never have to fit into a
single state value.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from estatebook.api import pages as paging
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import last_per_key
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize, temporarily_stored
from estatebook.sources.tables import BatchTable

_PAGE_KEY = ["request_id", "call_no"]
_PROGRESS_SCHEMA = """
    request_id string, first_page struct<workspace_id string, listed_at timestamp_ntz>,
    pages_read int, entries_read bigint, is_open boolean
"""


class PaginationStateStore:
    """Track pagination progress and pending pages across batches.

    The ``<name>_requests`` table has one narrow row per request with its read progress. Only pages
    that could not be processed on arrival are buffered, in ``<name>_waiting_pages``.
    """

    def __init__(self, out: Output, name: str, page_schema: StructType):
        progress_schema = StructType.fromDDL(_PROGRESS_SCHEMA)
        self._requests = BatchTable(
            out, f"{name}_requests", progress_schema, ["request_id"]
        )
        self._waiting = BatchTable(out, f"{name}_waiting_pages", page_schema, _PAGE_KEY)

    def unseen(self, responses: DataFrame) -> DataFrame:
        """Return the responses not yet processed or buffered, without parsing their bodies."""
        if self._requests.is_new():
            return responses
        page_keys = responses.select(*_PAGE_KEY)
        unread = _filter_unread_pages(
            page_keys, self._requests.read(matching=page_keys.select("request_id"))
        )
        new_keys = lookup(
            unread.select(*_PAGE_KEY), self._waiting.read(), _PAGE_KEY, "left_anti"
        )
        return lookup(responses, materialize(new_keys), _PAGE_KEY, "left_semi")

    def deliver(
        self,
        new_pages: DataFrame,
        process_pages: Callable[[DataFrame], None],
        batch_id: int | None = None,
    ) -> None:
        """Combine parsed ``new_pages`` with buffered pages and pass those ready to ``process_pages``.

        Progress is committed last. Replaying a batch after a failure at any point therefore emits
        the same pages again, or none if the batch had already completed.
        """
        request_ids = new_pages.select("request_id")
        progress = self._requests.read(matching=request_ids)
        buffered = self._waiting.read(matching=request_ids).withColumn(
            "is_kept", lit(True)
        )
        pages = _filter_unread_pages(
            new_pages.unionByName(buffered, allowMissingColumns=True), progress
        )
        # Renumber from the first unread page so the remaining pages chain like a full request.
        pages = pages.withColumn("call_no", col("call_no") - col("pages_read"))
        with temporarily_stored(paging.chain_within_blocks(pages)) as blocks:
            chained = paging.chain_blocks(blocks).withColumns(
                {
                    "call_no": col("call_no") + col("pages_read"),
                    "first_pos": col("first_pos") + col("entries_read"),
                    "workspace_id": coalesce("first_page.workspace_id", "workspace_id"),
                    "listed_at": coalesce("first_page.listed_at", "listed_at"),
                }
            )
            process_pages(chained.filter("is_read"))
            self._waiting.add(
                chained.filter("NOT is_read AND is_kept IS NULL"), batch_id
            )
            new_progress = chained.filter("is_read").selectExpr(
                "request_id",
                "struct(workspace_id, listed_at) AS first_page",
                "call_no + 1 AS pages_read",
                "first_pos + entry_count AS entries_read",
                "continues AS is_open",
            )
            self._requests.add(
                last_per_key(new_progress, ["request_id"], ["pages_read"]), batch_id
            )


def _filter_unread_pages(pages: DataFrame, progress: DataFrame) -> DataFrame:
    """Join pages to their request's progress and keep the unread pages of new or open requests."""
    joined = lookup(pages, progress, "request_id").fillna(
        0, ["pages_read", "entries_read"]
    )
    return joined.filter("is_open IS NOT FALSE AND call_no >= pages_read")
