"""Validate and decode the base64-encoded files in fetched definitions.

Payloads are by far the largest data in a tenant. These functions project each file to the columns
the caller needs during the scan, so a job that needs only sizes, hashes or a few extracted values
never shuffles a payload.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    unbase64,
    when,
)

from estatebook.definitions.fetches import FETCH_KEY, join_payloads, get_latest_per_item
from estatebook.functions import paths
from estatebook.functions.encoding import fingerprint, is_base64
from estatebook.functions.evaluation import let, evaluate_once
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

# Maps a file's path and bytes (null unless the verdict is "written") to the named columns to keep.
FileProjection = Callable[[Column, Column], list[Column]]

REJECTED_VERDICTS = ("unsafe_path", "bad_payload")


def keep_bytes(path: Column, content: Column) -> list[Column]:
    """Keep the full file content as ``file_bytes``."""
    return [content.alias("file_bytes")]


def keep_fingerprint(path: Column, content: Column) -> list[Column]:
    """Keep ``size_bytes`` and ``sha256``."""
    return fingerprint(content)


def keep_size(path: Column, content: Column) -> list[Column]:
    """Keep ``size_bytes``."""
    return fingerprint(content)[:1]


def keep_nothing(path: Column, content: Column) -> list[Column]:
    """Keep only the path and the verdict."""
    return []


def filter_files_by_path(
    definitions: DataFrame, file_paths: Iterable[str]
) -> DataFrame:
    """Filter each fetch's files to the given paths to avoid decoding the rest."""
    matching_files = F.filter(
        "definition_files", lambda file: file["file_path"].isin(*file_paths)
    )
    return definitions.withColumn("definition_files", matching_files)


def validate_fetches(definitions: DataFrame, keep: FileProjection) -> DataFrame:
    """Validate and decode the files of every fetch using `with_judged_files`."""
    validated = with_judged_files(definitions, keep)
    return validated.select("item_id", "workspace_id", "fetched_at", "files")


def with_judged_files(rows: DataFrame, keep: FileProjection) -> DataFrame:
    """Replace ``definition_files`` with validated ``files``.

    Each file has ``file_no``, ``file_path``, ``verdict`` and the columns returned by ``keep``.
    The verdict is ``unsafe_path`` if the path could escape the item's folder, ``bad_payload`` if
    the payload is not base64, ``overwritten`` if a later valid file has the same path, and
    otherwise ``written``.
    """

    def decode_file(file: Column, overwritten_numbers: Column) -> Column:
        is_overwritten = array_contains(overwritten_numbers, file["file_no"])
        verdict = when(is_overwritten, "overwritten").otherwise(file["verdict"])
        path = file["file_path"]
        metadata = (
            file["file_no"].alias("file_no"),
            path.alias("file_path"),
            verdict.alias("verdict"),
        )
        decoded = when(verdict == "written", unbase64(file["payload"]))
        return let(decoded, lambda content: struct(*metadata, *keep(path, content)))

    def decode_files(files: Column) -> Column:
        return let(
            _find_overwritten_files(files),
            lambda numbers: transform(files, lambda f: decode_file(f, numbers)),
        )

    files = let(transform("definition_files", _checked), decode_files)
    return rows.withColumn("files", evaluate_once(files)).drop("definition_files")


def get_current_fetches(definitions: DataFrame, keep: FileProjection) -> DataFrame:
    """Return the latest `validate_fetches` row for each item.

    Full file contents are shuffled either way, so they are decoded after the shuffle, when only
    the latest fetches remain. To avoid decoding older fetches with other projections, pass in the
    result of `fetches.get_latest_fetches`.
    """
    if keep is keep_bytes:
        return validate_fetches(get_latest_per_item(definitions), keep)
    return get_latest_per_item(validate_fetches(definitions, keep))


def with_current_files(
    items: DataFrame, definitions: DataFrame, keep: FileProjection
) -> DataFrame:
    """Add ``fetched_at`` and ``files`` to deduplicated items; both are null if there is no fetch.

    Full file contents are decoded after the join, so files of other items are never decoded.
    """
    if keep is keep_bytes:
        payloads = get_latest_per_item(definitions).select(
            *FETCH_KEY, "definition_files"
        )
        return with_judged_files(join_payloads(items, payloads, ["item_id"]), keep)
    return items.join(
        get_current_fetches(definitions, keep).drop("workspace_id"), "item_id", "left"
    )


def written(files: Column | str) -> Column:
    """Filter validated files to those with the verdict ``written``."""
    return F.filter(files, lambda file: file["verdict"] == "written")


def total(sizes: Column) -> Column:
    """Sum an array of sizes, treating a null element or a null array as 0."""
    zero = lit(0).cast("long")
    return coalesce(
        aggregate(sizes, zero, lambda acc, x: acc + coalesce(x, zero)), zero
    )


def _checked(file: Column, number: Column) -> Column:
    """Validate a single file's path and payload, without checking for duplicate paths."""
    path, payload = file["file_path"], file["payload"]
    verdict = (
        when(~paths.is_safe(path), "unsafe_path")
        .when(~is_base64(payload), "bad_payload")
        .otherwise("written")
    )
    return struct(path, number, verdict, payload).cast(
        "struct<file_path string, file_no int, verdict string, payload string>"
    )


def _find_overwritten_files(files: Column) -> Column:
    """Return the ``file_no`` of each valid file that is followed by another with the same path."""

    def find_duplicates(sorted_files: Column) -> Column:
        return F.filter(
            sorted_files,
            lambda f, i: f["file_path"] == get(sorted_files, i + 1)["file_path"],
        )

    return let(sort_array(written(files)), find_duplicates)["file_no"]


def unpack_definition_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode and validate the files of every item's current definition.

    Publishes ``definition_files`` with the decoded bytes; rejected files are flagged.
    """
    fetches = get_current_fetches(Estate(spark, source).item_definitions, keep_bytes)
    files = fetches.select("item_id", "workspace_id", inline("files")).select(
        "item_id",
        "file_no",
        "workspace_id",
        "file_path",
        "verdict",
        *fingerprint(col("file_bytes")),
        "file_bytes",
    )
    is_rejected = col("verdict").isin(*REJECTED_VERDICTS)
    return (
        Output(spark, output)
        .publish("definition_files", files, is_rejected)
        .drop("file_bytes")
    )
