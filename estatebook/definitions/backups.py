"""Select backups from earlier fetches and remap definitions to the new ids of restored items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    flatten,
    lit,
    lower,
    nullif,
    octet_length,
    size,
    transform,
    unbase64,
    when,
)

from estatebook.definitions import fetches, unpack
from estatebook.definitions.checkouts import pack_file
from estatebook.functions.encoding import is_base64, to_base64, utf8_text
from estatebook.functions.evaluation import let
from estatebook.functions.identifiers import extract_uuids, replace_uuids
from estatebook.operators.ranking import last_per_key

BACKUP_COLUMNS = ["backup_at", "file_count", "total_bytes"]


def is_valid_fetch() -> Column:
    """Return whether a fetch's validated ``files`` array is non-empty with no rejected files."""
    statuses = coalesce("files.verdict", array())
    return (size(statuses) > 0) & ~arrays_overlap(
        statuses, lit(list(unpack.REJECTED_VERDICTS))
    )


def get_latest_valid_backups(
    definitions: DataFrame, fetch_keys: DataFrame
) -> DataFrame:
    """Return each item's latest fetch in ``fetch_keys`` that passes `is_valid_fetch`.

    ``fetch_keys`` comes from `fetches.get_fetch_keys`. Each result row has the `BACKUP_COLUMNS`,
    the repacked ``definition_files``, and the ``ids`` that those files reference.
    """
    files = unpack.written("files")
    validated = unpack.validate_fetches(
        fetches.filter_by_keys(definitions, fetch_keys), unpack.keep_bytes
    )
    packed = transform(
        files, lambda file: pack_file(file["file_path"], file["file_bytes"])
    )
    return last_per_key(
        validated.filter(is_valid_fetch()), ["item_id"], ["fetched_at"]
    ).select(
        "item_id",
        col("fetched_at").alias("backup_at"),
        size(files).alias("file_count"),
        unpack.total(transform(files["file_bytes"], octet_length)).alias("total_bytes"),
        packed.alias("definition_files"),
        _flatten_distinct(transform(files["file_bytes"], _extract_ids)).alias("ids"),
    )


def extract_referenced_ids(definitions: DataFrame) -> DataFrame:
    """Return ``(item_id, ids)``: the distinct lowercase UUIDs in each item's current text files."""
    current = unpack.get_current_fetches(
        definitions, lambda _, file: [_extract_ids(file).alias("ids")]
    )
    return current.select("item_id", _flatten_distinct(col("files.ids")).alias("ids"))


def remap_ids(definition_files: Column, id_map: Column) -> Column:
    """Replace ids in packed text files using ``id_map``, leaving all other bytes unchanged."""

    def remap_file(file: Column) -> Column:
        def remap_and_encode(text: Column) -> Column:
            return to_base64(nullif(replace_uuids(text, id_map), text).cast("binary"))

        decoded = when(is_base64(file["payload"]), utf8_text(unbase64(file["payload"])))
        return file.withField(
            "payload", coalesce(let(decoded, remap_and_encode), file["payload"])
        )

    return transform(definition_files, remap_file)


def _extract_ids(content: Column) -> Column:
    return transform(extract_uuids(utf8_text(content)), lower)


def _flatten_distinct(arrays: Column) -> Column:
    return array_distinct(flatten(array_compact(arrays)))
