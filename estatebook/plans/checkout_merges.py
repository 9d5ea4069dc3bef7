"""Three-way merge of checkouts and workspace edits, so that deploying loses no changes.

A deployment overwrites an item's entire definition. When a checkout and its workspace differ, an
earlier fetch, the merge *base*, determines which side changed. All three sides are hashed on read,
and file contents are shuffled only for files that end up in an output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, expr, inline, isnull, lit, when

from estatebook.definitions import fetches, unpack
from estatebook.definitions.backups import is_valid_fetch
from estatebook.definitions.checkouts import (
    ITEM_FOLDER_KEY,
    START_PATH,
    read_checkout_files,
    to_definition_json,
    should_pack,
    select_item_files,
    collect_packed_files,
)
from estatebook.functions import paths
from estatebook.functions.encoding import fingerprint
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key, last_per_key
from estatebook.plans.deploy import find_local_items, with_deployed_ids
from estatebook.sources.estate import Estate, filter_by_workspaces
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

# Outcome for a file changed on both sides, keyed by the preferred side.
CONFLICT_OUTCOMES = {
    None: "conflict",
    "checkout": "take_checkout",
    "workspace": "keep_workspace",
}

_SIDES = ("base", "checkout", "workspace")
_FILE_KEY = [*ITEM_FOLDER_KEY, "relative_path"]
_ITEM_FILE_KEY = ["item_id", "relative_path"]


def get_base_and_latest_files(
    definitions: DataFrame, items: DataFrame, since: str | None
) -> DataFrame:
    """Return the validated ``files`` of each item's base and latest fetch, labeled by ``side``.

    The base is the latest fetch at or before ``since``. If ``since`` is None, it is the
    second-latest fetch, or the latest if there is only one.
    """
    fetch_keys = fetches.get_fetch_keys(definitions, items)
    latest = fetches.get_latest_per_item(fetch_keys)
    if since is None:
        candidates = lookup(
            fetch_keys,
            latest.selectExpr("item_id", "fetched_at AS latest_at"),
            "item_id",
        )
        order_by = [expr("fetched_at = latest_at"), desc("fetched_at")]
        base = first_per_key(candidates, ["item_id"], order_by).drop("latest_at")
    else:
        base = fetches.get_latest_per_item(
            fetch_keys.filter(col("fetched_at") <= lit(since).cast("timestamp_ntz"))
        )
    sides = base.selectExpr("*", "'base' AS side").union(
        latest.selectExpr("*", "'workspace'")
    )
    sides = materialize(sides)
    validated = unpack.validate_fetches(
        fetches.filter_by_keys(definitions, sides), unpack.keep_fingerprint
    )
    deduplicated = first_per_key(
        validated.drop("workspace_id"), fetches.FETCH_KEY, fetches.FETCH_KEY
    )
    return sides.join(deduplicated, fetches.FETCH_KEY).select(
        "item_id", "side", "files"
    )


def merge_files(
    local_digests: DataFrame, fetched_files: DataFrame, prefer: str | None = None
) -> DataFrame:
    """Return the merge ``outcome`` for each file whose local and workspace digests differ.

    The side that changed the file since the base takes precedence. ``checkout_change`` and
    ``workspace_change`` hold each side's change type: ``added``, ``changed``, ``removed`` or null.
    """
    if prefer not in CONFLICT_OUTCOMES:
        raise ValueError(f"prefer must be one of {tuple(CONFLICT_OUTCOMES)}")
    checkout_digests = local_digests.select(*_ITEM_FILE_KEY, lit("checkout"), "sha256")
    fetched_digests = fetched_files.select(
        "item_id", "side", inline(unpack.written("files"))
    ).selectExpr("item_id", "file_path AS relative_path", "side", "sha256")
    digest_by_side = (
        F.max(when(col("side") == side, col("sha256"))).alias(side) for side in _SIDES
    )
    outcome = (
        when(isnull("workspace_change"), "take_checkout")
        .when(isnull("checkout_change"), "keep_workspace")
        .otherwise(CONFLICT_OUTCOMES[prefer])
    )
    return (
        fetched_digests.union(checkout_digests)
        .groupBy(*_ITEM_FILE_KEY)
        .agg(*digest_by_side)
        .filter("checkout IS DISTINCT FROM workspace")
        .select(*_ITEM_FILE_KEY, _change_type("checkout"), _change_type("workspace"))
        .withColumn("outcome", outcome)
    )


def get_retained_files(resolved_plan: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the workspace's ``file_bytes`` for each ``keep_workspace`` file, null if deleted."""
    retained = resolved_plan.filter("outcome = 'keep_workspace'").select(
        "item_id", *_FILE_KEY
    )
    current_fetches = unpack.get_current_fetches(
        fetches.get_latest_fetches(definitions, retained), unpack.keep_bytes
    )
    files = current_fetches.select("item_id", inline(unpack.written("files")))
    files = files.selectExpr("item_id", "file_path AS relative_path", "file_bytes")
    file_path = paths.join("item_path", "relative_path").alias("file_path")
    return fetches.join_payloads(retained, files, _ITEM_FILE_KEY).select(
        *_FILE_KEY, file_path, "file_bytes"
    )


def merged_definitions(
    resolved_plan: DataFrame, local_files: DataFrame, retained_files: DataFrame
) -> DataFrame:
    """Build the packed ``definition`` of each item that takes any change from its checkout."""
    updated_items = (
        resolved_plan.filter("outcome = 'take_checkout'")
        .select(*ITEM_FOLDER_KEY, "item_id")
        .distinct()
    )
    checkout_files = local_files.join(retained_files, _FILE_KEY, "left_anti").select(
        *_FILE_KEY, "file_bytes"
    )
    files = checkout_files.union(
        retained_files.filter("file_bytes IS NOT NULL").select(*checkout_files.columns)
    )
    definition = to_definition_json(collect_packed_files(lit(True))).alias("definition")
    return (
        files.join(updated_items, ITEM_FOLDER_KEY)
        .groupBy(*ITEM_FOLDER_KEY, "item_id")
        .agg(definition)
    )


def _change_type(side: str) -> Column:
    return (
        when(col(side).eqNullSafe(col("base")), None)
        .when(isnull("base"), "added")
        .when(isnull(side), "removed")
        .otherwise("changed")
        .alias(f"{side}_change")
    )


def checkout_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    since: str | None = None,
    prefer: str | None = None,
    start_path: str = START_PATH,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Run a file-level three-way merge of each checkout with the edits made in its workspace.

    ``since`` is the UTC time at which both sides were last in sync; it defaults to the time of each
    item's second-latest fetch. A file changed on both sides is a conflict and blocks its item,
    unless ``prefer`` is ``checkout`` or ``workspace``. Templates are compared unrendered. If
    several folders map to one item, the last is used, as in a deployment.

    Publishes ``file_merge`` (conflicts flagged), ``merged_definitions`` (to deploy),
    ``checkout_updates`` (to commit; null bytes mark a deletion) and ``merged_items`` (items with an
    invalid base or latest fetch quarantined).
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(estate, checkout, start_path, workspaces, reused=True)
    items = filter_by_workspaces(estate.catalog_items, workspaces)
    definitions = estate.item_definitions
    matched = with_deployed_ids(find_local_items(files, start_path), items).filter(
        "item_id IS NOT NULL"
    )
    folders = materialize(last_per_key(matched, ["item_id"], ["item_path"]))

    fetched_files = materialize(get_base_and_latest_files(definitions, folders, since))
    problem = when(~bool_and(is_valid_fetch()), "broken_fetch").alias("problem")
    fetch_problems = fetched_files.groupBy("item_id").agg(problem)
    folders = out.publish_valid("merged_items", folders.join(fetch_problems, "item_id"))
    folders = folders.select(*ITEM_FOLDER_KEY, "item_id")

    local_files = (
        select_item_files(files, start_path)
        .filter(should_pack())
        .select(*_FILE_KEY, "file_bytes")
    )
    local_digests = local_files.select(*_FILE_KEY, *fingerprint(col("file_bytes")))
    merged = merge_files(
        lookup(local_digests, folders, ITEM_FOLDER_KEY, "inner"), fetched_files, prefer
    )
    plan = lookup(merged, folders, "item_id", "inner").select(
        *_FILE_KEY, "item_id", "checkout_change", "workspace_change", "outcome"
    )
    is_conflict = col("outcome") == "conflict"
    plan = out.publish("file_merge", plan, is_conflict)

    conflicted_items = plan.filter(is_conflict).select("item_id").distinct()
    resolved_plan = lookup(plan, conflicted_items, "item_id", "left_anti")
    retained_files = out.publish(
        "checkout_updates", get_retained_files(resolved_plan, definitions)
    )
    out.publish(
        "merged_definitions",
        merged_definitions(resolved_plan, local_files, retained_files),
    )
    return plan
