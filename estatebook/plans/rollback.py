"""Roll back partial changes left by failed deployments between release stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    desc,
    isnotnull,
    isnull,
    when,
)

from estatebook.definitions.backups import BACKUP_COLUMNS, get_latest_valid_backups
from estatebook.definitions.checkouts import to_definition_json
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import as_of_join
from estatebook.plans.history import (
    FAILED_STATUSES,
    get_latest_operations,
    get_deployed_items,
)
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

_ITEM_CHANGE_KEY = ["operation_id", "item_id"]


def find_changes_to_undo(operations: DataFrame) -> DataFrame:
    """Return each item changed by a deployment marked ``to_undo``, with ``was_created`` and the
    next deployment of that item as ``superseded_by``.

    An as-of join finds the next deployment, so an item present in every deployment adds no extra cost.
    """
    changes = materialize(
        get_deployed_items(operations.filter("start_time IS NOT NULL"))
        .filter("target_item_id IS NOT NULL")
        .groupBy(
            "operation_id",
            col("target_item_id").alias("item_id"),
            "start_time",
            "to_undo",
        )
        .agg(bool_or(col("diff_state") == "New").alias("was_created"))
    )
    successors = changes.selectExpr(
        *_ITEM_CHANGE_KEY, "start_time", "operation_id AS superseded_by"
    )
    latest_first = [
        desc("start_time"),
        desc("operation_id"),
        asc_nulls_first("superseded_by"),
    ]
    return as_of_join(
        changes.filter("to_undo"),
        successors,
        ["item_id"],
        latest_first,
        "superseded_by",
    )


def plan_rollback(changes: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the rollback ``action`` for each change and the ``definition`` to restore.

    ``changes`` is the materialized result of `find_changes_to_undo`. All but an item's latest
    deployment are superseded, so each fetch is examined at most once.
    """
    updates = changes.filter("superseded_by IS NULL AND NOT was_created")
    fetch_keys = definitions.drop("definition_files")
    candidate_fetches = lookup(
        fetch_keys, updates.select("item_id", "start_time"), "item_id", "inner"
    )
    backups = get_latest_valid_backups(
        definitions, candidate_fetches.filter("fetched_at < start_time")
    )
    action = (
        when(isnotnull("superseded_by"), "superseded")
        .when(col("was_created"), "delete")
        .when(isnull("backup_at"), "no_backup")
        .otherwise("revert")
    )
    definition = when(
        isnotnull("backup_at"), to_definition_json(col("definition_files"))
    )
    return changes.join(
        backups.join(updates[_ITEM_CHANGE_KEY], "item_id"), _ITEM_CHANGE_KEY, "left"
    ).select(
        *_ITEM_CHANGE_KEY,
        "superseded_by",
        action.alias("action"),
        *BACKUP_COLUMNS,
        definition.alias("definition"),
    )


def release_rollback(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    operations: Sequence[int] | None = None,
) -> DataFrame:
    """Roll back failed deployments: delete created items and restore overwritten definitions.

    ``operations`` lists the ids of the failed deployments to roll back (default: all). Items that
    have since been redeployed are skipped. Publishes ``rollback``, with items that have no backup
    flagged, ``items_to_delete``, ``reverted_definitions`` and ``deployments_not_undone``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    to_undo = col("operation_status").isin(*FAILED_STATUSES)
    if operations is not None:
        to_undo &= col("operation_id").isin(list(operations))
    latest_operations = get_latest_operations(estate.release_operations).withColumn(
        "to_undo", to_undo
    )
    latest_operations = materialize(
        latest_operations.select("operation_id", "start_time", "steps", "to_undo")
    )

    problem = "CASE WHEN start_time IS NULL THEN 'no_start_time' ELSE 'no_steps' END AS problem"
    invalid_operations = latest_operations.filter(
        "to_undo AND (start_time IS NULL OR nvl(array_size(steps), 0) = 0)"
    )
    out.publish_valid(
        "deployments_not_undone", invalid_operations.selectExpr("operation_id", problem)
    )

    changes = materialize(find_changes_to_undo(latest_operations))
    plan = materialize(plan_rollback(changes, estate.item_definitions))
    out.publish("items_to_delete", plan.filter("action = 'delete'")[_ITEM_CHANGE_KEY])
    out.publish(
        "reverted_definitions",
        plan.filter("action = 'revert'")[*_ITEM_CHANGE_KEY, "definition"],
    )
    return out.publish(
        "rollback", plan.drop("definition"), col("action") == "no_backup"
    )
