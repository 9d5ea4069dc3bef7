"""Read payloads for selected fetches only.

The fetches a job needs are determined from the metadata columns, a tiny part of the table.
Selecting them first lets the payload scan prune partitions and row groups, and avoids decoding
any other fetch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from estatebook.operators.joins import lookup, prefilter_by_keys
from estatebook.operators.ranking import last_per_key
from estatebook.sources.scratch import materialize

FETCH_KEY = ["item_id", "fetched_at"]

# Optional partition column of the landed definitions table.
BUCKET_COLUMN = "bucket"

# Filtering on more workspace ids than this would skip very few row groups.
_MAX_LISTED_WORKSPACES = 200


def get_workspace_bucket(workspace: Column | str, num_buckets: int) -> Column:
    """Return the hash partition that stores a workspace's fetches."""
    return pmod(F.hash(workspace), lit(num_buckets))


def get_fetch_keys(definitions: DataFrame, items: DataFrame) -> DataFrame:
    """Return the metadata columns of all fetches of the given items, including duplicates."""
    keys = definitions.drop("definition_files")
    return lookup(keys, items.select("item_id"), "item_id", "left_semi")


def filter_by_keys(definitions: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the fetches that match a subset of `get_fetch_keys` rows, including duplicates.

    Buckets and workspaces come from the keys rather than the catalog, so an item fetched in
    another workspace is still found, and the number of buckets may change over time.
    """
    keys = materialize(keys)
    return _prune_by_stored_keys(definitions, keys).join(
        keys.select(*FETCH_KEY), FETCH_KEY, "left_semi"
    )


def get_latest_fetches(definitions: DataFrame, items: DataFrame) -> DataFrame:
    """Return the latest fetch for each ``item_id`` in ``items``, including duplicates."""
    return filter_by_keys(
        definitions, get_latest_per_item(get_fetch_keys(definitions, items))
    )


def get_latest_per_item(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches to the latest row per item."""
    return last_per_key(fetches, ["item_id"], ["fetched_at"])


def join_payloads(
    df: DataFrame, payloads: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join payloads without broadcasting them, as they expand to ten times their disk size."""
    return df.join(payloads.hint("merge"), list(join_keys), "left")


class CurrentPayloads:
    """The latest fetch for each ``item_id`` in ``items``, selected once and reused across steps.

    If ``items`` is omitted, all items are included.
    """

    def __init__(self, definitions: DataFrame, items: DataFrame | None = None):
        self._candidates = definitions
        if items is not None:
            keys = materialize(get_latest_per_item(get_fetch_keys(definitions, items)))
            timestamped = _prune_by_stored_keys(definitions, keys).filter(
                "fetched_at IS NOT NULL"
            )
            self._candidates = prefilter_by_keys(timestamped, keys, FETCH_KEY)

    def attach(
        self,
        df: DataFrame,
        id_col: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Left join the selected items' latest ``definition_files`` to ``df`` on ``id_col``.

        Selecting the latest fetches, deduplicating them and joining share one shuffle. An optional
        ``transform`` maps the files to other columns during the scan, so only those are shuffled.
        """
        fetches = self._candidates.select(*FETCH_KEY, "definition_files")
        latest = get_latest_per_item(transform(fetches) if transform else fetches).drop(
            "fetched_at"
        )
        return join_payloads(df, latest.withColumnRenamed("item_id", id_col), [id_col])


def _prune_by_stored_keys(definitions: DataFrame, keys: DataFrame) -> DataFrame:
    if BUCKET_COLUMN in keys.columns:
        buckets = keys.select(collect_set(BUCKET_COLUMN)).first()[0]
        definitions = definitions.filter(col(BUCKET_COLUMN).isin(buckets))
    workspace_rows = (
        keys.select("workspace_id").distinct().take(_MAX_LISTED_WORKSPACES + 1)
    )
    if len(workspace_rows) <= _MAX_LISTED_WORKSPACES:
        definitions = definitions.filter(
            col("workspace_id").isin([ws_id for (ws_id,) in workspace_rows])
        )
    return definitions
