"""Compare two versions of an item file by file, using hashes rather than file contents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from estatebook.definitions.unpack import validate_fetches, keep_fingerprint, written
from estatebook.functions.evaluation import let
from estatebook.operators.ranking import first_per_key, with_previous
from estatebook.sources.estate import Estate


def diff_files(old_files: Column, new_files: Column) -> Column:
    """Return ``(file_path, old_bytes, new_bytes)`` for each file that differs between two arrays.

    Both inputs are arrays of ``(file_path, size_bytes, sha256)`` with unique paths; null is treated
    as empty. The size is null on the side where the file is missing. Sorting the concatenated
    arrays makes the two versions of a file adjacent.
    """

    def tag_files(files: Column, is_new: bool) -> Column:
        def tag_file(file: Column) -> Column:
            return struct(
                file["file_path"].alias("file_path"),
                lit(is_new).alias("is_new"),
                file["size_bytes"].alias("size_bytes"),
                file["sha256"].alias("sha256"),
            )

        return coalesce(transform(files, tag_file), array())

    def diff_sorted_files(files: Column) -> Column:
        def diff_file(file: Column, index: Column) -> Column:
            adjacent = get(files, index + when(file["is_new"], -1).otherwise(1))
            other = when(adjacent["file_path"] == file["file_path"], adjacent)
            sizes = when(file["is_new"], array(other["size_bytes"], file["size_bytes"]))
            sizes = sizes.otherwise(array(file["size_bytes"], other["size_bytes"]))
            return when(
                other.isNull() | (file["is_new"] & (other["sha256"] != file["sha256"])),
                struct(
                    file["file_path"].alias("file_path"),
                    sizes[0].alias("old_bytes"),
                    sizes[1].alias("new_bytes"),
                ),
            )

        return F.filter(transform(files, diff_file), lambda diff: diff.isNotNull())

    return let(
        sort_array(concat(tag_files(old_files, False), tag_files(new_files, True))),
        diff_sorted_files,
    )


def classify_change(new_only_label: str, old_only_label: str) -> Column:
    """Label a `diff_files` row as new-only, old-only or ``changed``."""
    return (
        when(isnull("old_bytes"), new_only_label)
        .when(isnull("new_bytes"), old_only_label)
        .otherwise("changed")
    )


def diff_consecutive_fetches(definitions: DataFrame) -> DataFrame:
    """Return the files that differ between consecutive fetches of each item.

    A fetch with no files is a failed read, not a deletion, and is skipped. Fetches are ordered
    using only their timestamps; hashes are then joined only to those that belong to a pair.
    """
    fetch_key = ["item_id", "fetched_at"]
    definitions = definitions.filter("array_size(definition_files.file_path) > 0")
    pairs = with_previous(
        definitions.select(*fetch_key).distinct(),
        ["item_id"],
        fetch_key,
        ["fetched_at"],
    )
    pair_sides = pairs.selectExpr(
        "item_id",
        "struct(fetched_at AS later, previous.fetched_at AS earlier) AS pair",
        "stack(2, 'old', previous.fetched_at, 'new', fetched_at) AS (side, fetched_at)",
    )
    version_aggs = [
        any_value(when(col("side") == side, written("files")), True).alias(side)
        for side in ("old", "new")
    ]
    return (
        first_per_key(
            validate_fetches(definitions, keep_fingerprint), fetch_key, fetch_key
        )
        .join(pair_sides, fetch_key)
        .groupBy("item_id", "pair")
        .agg(*version_aggs)
        .select("item_id", "pair", inline(diff_files(col("old"), col("new"))))
        .select(
            "item_id",
            col("pair.later").alias("fetched_at"),
            "file_path",
            col("pair.earlier").alias("previous_fetched_at"),
            classify_change("added", "removed").alias("change"),
            "old_bytes",
            "new_bytes",
        )
    )


def definition_changes(spark: SparkSession, source: str) -> DataFrame:
    """Build the history of definitions: the files added, removed or changed between fetches."""
    return diff_consecutive_fetches(Estate(spark, source).item_definitions)
