"""Detect drift between checkouts and deployed items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from estatebook.definitions import unpack
from estatebook.definitions.checkouts import (
    ITEM_FOLDER_KEY,
    read_checkout_files,
    should_pack,
    select_item_files,
)
from estatebook.definitions.comparison import classify_change
from estatebook.functions.encoding import fingerprint
from estatebook.operators.joins import lookup
from estatebook.plans.deploy import platform_display_name, with_deployed_ids
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize

_FILE_KEY = [*ITEM_FOLDER_KEY, "relative_path"]


def find_drifted_files(
    files: DataFrame, items: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Find the files that differ between each item folder and the item's current definition.

    Both sides are hashed on read and then joined on the file key.
    """
    local_digests = materialize(
        select_item_files(files).select(
            *_FILE_KEY,
            "item_type",
            platform_display_name().alias("display_name"),
            should_pack().alias("packed"),
            *fingerprint(col("file_bytes")),
        )
    )
    folders = with_deployed_ids(local_digests.filter("display_name IS NOT NULL"), items)
    fetched_items = lookup(
        folders, definitions.select("item_id").distinct(), "item_id", "left_semi"
    )
    folders = materialize(fetched_items.select(*ITEM_FOLDER_KEY, "item_id"))

    fetches = unpack.get_current_fetches(definitions, unpack.keep_fingerprint)
    remote_files = (
        lookup(folders, fetches.select("item_id", "files"), "item_id", "inner")
        .select(*ITEM_FOLDER_KEY, inline(unpack.written("files")))
        .select(*ITEM_FOLDER_KEY, "file_path", "size_bytes", "sha256")
        .toDF(*_FILE_KEY, "old_bytes", "old_sha256")
    )
    local_files = local_digests.filter("packed").selectExpr(
        *_FILE_KEY, "size_bytes AS new_bytes", "sha256"
    )
    drifted_files = local_files.join(remote_files, _FILE_KEY, "full").filter(
        "NOT sha256 <=> old_sha256"
    )
    return lookup(drifted_files, folders, ITEM_FOLDER_KEY, "inner").select(
        *_FILE_KEY,
        "item_id",
        classify_change("only_local", "only_remote").alias("drift"),
        col("new_bytes").alias("local_bytes"),
        col("old_bytes").alias("remote_bytes"),
    )


def definition_drift(
    spark: SparkSession, source: str, checkout: str | None = None
) -> DataFrame:
    """Report file-level differences between checkouts and deployed definitions."""
    estate = Estate(spark, source)
    files = read_checkout_files(estate, checkout)
    return find_drifted_files(files, estate.catalog_items, estate.item_definitions)
