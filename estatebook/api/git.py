"""Derive workspace git sync state, update outcomes and pending changes from status checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    getbit,
    inline,
    isnull,
    length,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    replace,
    sequence,
    struct,
    transform,
    when,
)

from estatebook.api.responses import CALL_ORDER, get_successful_responses, parse_calls
from estatebook.functions import json
from estatebook.functions.text import empty_to_null
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import last_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.scratch import materialize

# Maximum client attempts to update a workspace. Each attempt makes up to two status checks.
MAX_ATTEMPTS = 10


def _with_sync_status(checks: DataFrame) -> DataFrame:
    """Add both commit hashes and ``in_sync``, which is true if they are non-empty and equal."""
    return checks.withColumns(
        {
            "remote_commit": empty_to_null(
                json.get_string("document", "$.remoteCommitHash")
            ),
            "workspace_head": empty_to_null(
                json.get_string("document", "$.workspaceHead")
            ),
        }
    ).withColumn("in_sync", expr("(remote_commit = workspace_head) IS TRUE"))


def get_sync_states(responses: DataFrame) -> DataFrame:
    """Return each workspace's latest status check and the start of any ongoing out-of-sync period."""
    checks = _with_sync_status(
        get_successful_responses(responses, "git_status")
    ).select("workspace_id", *CALL_ORDER, "remote_commit", "workspace_head", "in_sync")
    checks = materialize(checks.distinct())
    sort_key = struct(*CALL_ORDER)
    last_synced = (
        checks.filter("in_sync")
        .groupBy("workspace_id")
        .agg(F.max(sort_key).alias("synced"))
    )
    is_after_last_sync = isnull("synced") | (sort_key > col("synced"))
    state = struct(
        col("requested_at").alias("checked_at"),
        "remote_commit",
        "workspace_head",
        "in_sync",
    )
    return (
        lookup(checks, last_synced, "workspace_id")
        .groupBy("workspace_id")
        .agg(
            max_by(state, sort_key).alias("last"),
            F.min(when(is_after_last_sync, col("requested_at"))).alias("behind_since"),
            count("*").alias("checks"),
        )
        .select("workspace_id", "last.*", "behind_since", "checks")
    )


def get_update_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome, status check count and number of updates sent per git update request.

    A request's checks are encoded as a string: ``S`` in sync, ``B`` behind, ``U`` unavailable and
    ``-`` missing. An inconclusive attempt is either ``U``, or ``BB`` with an update sent between
    the two checks. The checks that follow the inconclusive attempts determine the outcome.
    """
    max_calls = 2 * MAX_ATTEMPTS
    checks = parse_calls(responses, "git_status")
    call_bit = expr(
        f"IF(call_no BETWEEN 0 AND {max_calls - 1}, shiftleft(1, call_no), 0)"
    )
    is_unavailable = isnull("document") | col("body").rlike(r"\A\s*\{\s*\}")

    def build_call_bitmask(condition: Column) -> Column:
        return bit_or(when(condition, call_bit).otherwise(0))

    def encode_status(call_no: Column) -> Column:
        cases = [when(getbit(code, call_no) == 1, code) for code in "SUB"]
        return coalesce(*cases, lit("-"))

    status_sequences = (
        _with_sync_status(checks)
        .withColumn("unavailable", is_unavailable)
        .groupBy("request_id")
        .agg(
            build_call_bitmask(col("in_sync")).alias("S"),
            build_call_bitmask(col("unavailable")).alias("U"),
            build_call_bitmask(~col("in_sync") & ~col("unavailable")).alias("B"),
        )
        .withColumn(
            "letters", transform(sequence(lit(0), lit(max_calls)), encode_status)
        )
        .select("request_id", array_join("letters", "").alias("word"))
    )

    exhausted_pattern = rf"(?:U|BB){{{MAX_ATTEMPTS}}}"
    outcome_pattern = r"(?:U|BB)*+(B?.)"
    pattern = rf"\A(?:{exhausted_pattern}|{outcome_pattern})"
    matched = regexp_extract("word", pattern, 0)
    last_attempt = regexp_extract("word", pattern, 1)
    outcome = (
        when(last_attempt == "", "retries_exceeded")
        .when(last_attempt == "S", "up_to_date")
        .when(last_attempt == "BS", "updated")
        .when(last_attempt == "BU", "status_lost")
        .otherwise("pending")
    )
    return status_sequences.select(
        "request_id",
        outcome.alias("outcome"),
        length(replace(matched, lit("-"))).alias("calls_read"),
        regexp_count(matched, lit("B.")).alias("updates_sent"),
    )


def count_pending_changes(responses: DataFrame) -> DataFrame:
    """Count the changes in each workspace's latest status check by item type and change type."""

    def parse_change(change: Column) -> Column:
        return struct(
            *json.get_strings(
                change,
                item_type="$.itemMetadata.itemType",
                remote_change="$.remoteChange",
                workspace_change="$.workspaceChange",
            )
        )

    checks = get_successful_responses(responses, "git_status").withColumn(
        "changes", transform(json.get_array("document", "$.changes"), parse_change)
    )
    changes = last_per_key(checks, ["workspace_id"], CALL_ORDER).select(
        "workspace_id", col("requested_at").alias("checked_at"), inline("changes")
    )
    return changes.groupBy(*changes.columns).agg(count("*").alias("item_count"))


def git_sync_state(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each workspace is in sync with its branch and, if not, when it fell behind."""
    return get_sync_states(Estate(spark, source).api_responses)


def git_update_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Determine the outcome of each workspace update from git, based on its status checks."""
    return get_update_outcomes(Estate(spark, source).api_responses)


def git_pending_changes(spark: SparkSession, source: str) -> DataFrame:
    """Report the changes that the next git update or commit would apply for each workspace."""
    return count_pending_changes(Estate(spark, source).api_responses)
