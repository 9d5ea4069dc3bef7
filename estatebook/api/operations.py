"""Derive the outcomes of long-running operations from their status polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from estatebook.api.responses import parse_calls
from estatebook.functions import json
from estatebook.operators.ranking import aggregate_by_key
from estatebook.sources.estate import Estate

# Maximum number of times a client polls after the initial status check.
MAX_POLLS = 10

# Known statuses returned by the API.
FINAL_STATUSES = ("Succeeded", "Failed", "Undefined")
PENDING_STATUSES = ("Running", "NotStarted")

# Aggregations that merge `summarize_polls` rows per operation. They are commutative, idempotent and
# associative. An operation can only exceed its retries if no poll has a terminal outcome.
POLL_AGGREGATIONS = {
    "workspace_id": "max_by(workspace_id, rank)",
    "outcome": f"""IF(max(rank) <= {MAX_POLLS} AND bit_count(bit_or(calls_seen)) > {MAX_POLLS},
        'retries_exceeded', max_by(outcome, rank))""",
    "last_status": "max_by(last_status, rank)",
    "polls": "max_by(polls, rank)",
    "decided_at": "max_by(decided_at, rank)",
    "rank": "max(rank)",
    "calls_seen": "bit_or(calls_seen)",
}


def summarize_polls(responses: DataFrame) -> DataFrame:
    """Map each poll to a partial summary of its operation. Supports streaming ``responses``.

    An unknown status is an ``error`` on the initial check and is ignored afterwards. A final status
    maps to ``ok`` or ``failed``; any other leaves the operation ``pending``. The earliest call with
    a terminal outcome has the highest ``rank``. Among pending calls, the latest ranks highest.
    """
    call_no = col("call_no")
    status = col("last_status")
    polls = parse_calls(
        responses.filter(call_no.between(0, MAX_POLLS)), "operations"
    ).withColumn(
        "last_status", coalesce(json.get_string("document", "$.status"), lit("Unknown"))
    )
    terminal_outcome = (
        when(status == "Succeeded", "ok")
        .when(status.isin(*FINAL_STATUSES), "failed")
        .when((call_no == 0) & ~status.isin(*PENDING_STATUSES), "error")
    )
    return polls.withColumns(
        {
            "outcome": coalesce(terminal_outcome, lit("pending")),
            "polls": call_no,
            "decided_at": col("requested_at"),
            "rank": when(terminal_outcome.isNull(), call_no).otherwise(
                2 * MAX_POLLS + 1 - call_no
            ),
            "calls_seen": expr("shiftleft(1, call_no)"),
        }
    ).select("request_id", *POLL_AGGREGATIONS)


def operation_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate status polls into one outcome per long-running operation."""
    summaries = summarize_polls(Estate(spark, source).api_responses)
    return aggregate_by_key(summaries, ["request_id"], POLL_AGGREGATIONS).drop(
        "rank", "calls_seen"
    )
