"""Report past deployments between release stages and their impact on model refreshes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    asc_nulls_last,
    col,
    desc_nulls_last,
    get,
    inline,
    isnotnull,
    isnull,
    max_by,
    sort_array,
    struct,
    transform,
    when,
)

from estatebook.catalog.names import get_release_stages
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import as_of_join, first_per_key
from estatebook.refreshes.history import (
    deduplicate_refreshes,
    elapsed_seconds,
    filter_finished,
)
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

FAILED_STATUSES = ("Failed", "Undefined")


def get_latest_operations(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot of each deployment, with its latest non-null ``steps``."""
    state = struct(*snapshots.drop("operation_id", "steps").columns)
    steps_seen_at = when(isnotnull("steps"), col("seen_at"))
    return (
        snapshots.groupBy("operation_id")
        .agg(
            max_by(state, "seen_at").alias("last"),
            max_by("steps", steps_seen_at).alias("steps"),
        )
        .select("operation_id", "last.*", "steps")
    )


def get_deployed_items(operations: DataFrame) -> DataFrame:
    """Explode each deployment into one row per created or updated item, keeping its columns."""
    steps = transform(
        _filter_succeeded_steps("New", "Different"),
        lambda step: step.dropFields("error_code"),
    )
    return operations.select("*", inline(array_distinct(steps))).drop(
        "steps", "step_status"
    )


def summarize_deployments(operations: DataFrame, objects: DataFrame) -> DataFrame:
    """Summarize each deployment's source and target workspaces, outcome and deployed items.

    ``problem`` is set if its release chain or either of its stages is unknown.
    """
    stages = first_per_key(
        get_release_stages(objects), ["chain_id", "stage_id"], ["stage_no"]
    )
    stages = stages.select("chain_id", "stage_id", struct("stage_workspace_id"))
    for side in ("source", "target"):
        join_key = ["chain_id", f"{side}_stage_id"]
        operations = lookup(operations, stages.toDF(*join_key, side), join_key)
    chains = objects.filter("kind = 'release_chain'").selectExpr(
        "object_id AS chain_id", "kind"
    )
    problem = when(isnull("kind"), "unknown_chain").when(
        isnull("source") | isnull("target"), "unknown_stage"
    )

    status = col("operation_status")
    outcome = (
        when(status == "Succeeded", "ok")
        .when(status.isin(*FAILED_STATUSES), "failed")
        .when(status.isin("Running", "NotStarted"), "pending")
        .otherwise("unknown")
    )
    deployed_item_ids = sort_array(
        array_distinct(_filter_succeeded_steps("New", "Different")["source_item_id"])
    )
    failed_steps = F.filter("steps", lambda step: step["step_status"] == "Failed")
    return lookup(operations, chains.distinct(), "chain_id").select(
        "operation_id",
        "chain_id",
        col("source.stage_workspace_id").alias("source_workspace_id"),
        col("target.stage_workspace_id").alias("target_workspace_id"),
        "performed_by",
        "start_time",
        elapsed_seconds().alias("seconds"),
        outcome.alias("outcome"),
        array_size("steps").alias("step_count"),
        array_size(_filter_succeeded_steps("New")).alias("created_items"),
        array_size(_filter_succeeded_steps("Different")).alias("updated_items"),
        array_join(deployed_item_ids, ",").alias("moved_item_ids"),
        array_size(failed_steps).alias("failed_steps"),
        get(array_compact(failed_steps["error_code"]), 0).alias("first_error"),
        problem.alias("problem"),
    )


def compare_refreshes(operations: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Classify each model deployment by the refreshes immediately before and after it.

    Both lookups are as-of joins, so the cost per model scales with the sum of its refresh and
    deployment counts rather than their product.
    """
    deployments = materialize(
        get_deployed_items(operations.filter("end_time >= start_time"))
        .filter("item_type = 'SemanticModel' AND target_item_id IS NOT NULL")
        .selectExpr(
            "operation_id", "target_item_id AS model_id", "start_time", "end_time"
        )
        .distinct()
    )
    runs, model_ids = filter_finished(refreshes).filter(
        "end_time >= start_time"
    ), deployments.select("model_id")
    runs = materialize(lookup(runs, model_ids.distinct(), "model_id", "left_semi"))
    run_result = struct("refresh_id", "failed", "error_code")
    join_key = ["operation_id", "model_id"]

    def find_nearest_refresh(
        output_col: str, deploy_time_col: str, run_time_col: str, sort_fn: Callable
    ) -> DataFrame:
        deploy_events = deployments.select(
            *join_key, col(deploy_time_col).alias("time")
        )
        refresh_events = runs.select(
            "model_id", col(run_time_col).alias("time"), run_result.alias(output_col)
        )
        order_by = [sort_fn(column) for column in ("time", output_col, "operation_id")]
        return as_of_join(
            deploy_events, refresh_events, ["model_id"], order_by, output_col
        ).drop("time")

    before = find_nearest_refresh("before", "start_time", "end_time", asc_nulls_last)
    after = find_nearest_refresh("after", "end_time", "start_time", desc_nulls_last)
    failed_before = col("before.failed")
    failed_after = col("after.failed")
    verdict = (
        when(isnull("after"), "unverified")
        .when(~failed_after, when(failed_before, "mended").otherwise("healthy"))
        .otherwise(when(~failed_before, "broken").otherwise("failing"))
    )
    return before.join(after, join_key).select(
        *join_key,
        col("before.refresh_id").alias("before_refresh_id"),
        col("after.refresh_id").alias("after_refresh_id"),
        verdict.alias("verdict"),
        "after.error_code",
    )


def _filter_succeeded_steps(*diff_states: str) -> Column:
    succeeded = F.filter("steps", lambda step: step["step_status"] == "Succeeded")
    return F.filter(succeeded, lambda step: step["diff_state"].isin(*diff_states))


def release_operation_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the deployed items and outcome of each deployment between release stages.

    Publishes ``release_history``, with deployments of unknown chains or stages flagged, and
    ``released_items``.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    operations = materialize(get_latest_operations(estate.release_operations))
    out.publish(
        "released_items", get_deployed_items(operations.select("operation_id", "steps"))
    )
    history = summarize_deployments(operations, estate.tenant_objects)
    return out.publish("release_history", history, isnotnull("problem")).drop("problem")


def release_refresh_check(spark: SparkSession, source: str) -> DataFrame:
    """Find the deployments that broke or fixed a semantic model's refresh."""
    estate = Estate(spark, source)
    operations = get_latest_operations(estate.release_operations)
    return compare_refreshes(operations, deduplicate_refreshes(estate.refreshes))
