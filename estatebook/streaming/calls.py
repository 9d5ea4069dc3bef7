"""Streaming jobs over the API call log: redaction, error rates and operation outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, struct, window

from estatebook.api.operations import POLL_AGGREGATIONS, summarize_polls
from estatebook.api.redaction import redact_headers
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.streaming.running import (
    FILES_PER_BATCH,
    aggregate_stream,
    aggregate_deduplicated_stream,
    append,
)

THROTTLED_STATUS = 429
LATE_AFTER = "INTERVAL 10 MINUTES"

_HOURLY_KEY = ["dataset", "hour_start"]
_RATE_AGGREGATIONS = {
    "calls": "sum(calls)",
    "failed_calls": "sum(failed_calls)",
    "throttled_calls": "sum(throttled_calls)",
    "late_calls": "sum(late_calls)",
    "failure_rate": "sum(failed_calls) / sum(calls)",
}


def summarize_calls(responses: DataFrame) -> DataFrame:
    """Return partial metrics for each ``call``, ready to be aggregated by dataset and hour."""

    def to_indicator(condition: Column) -> Column:
        return condition.eqNullSafe(True).cast("long")

    failed_calls = to_indicator(~col("ok"))
    return responses.select(
        struct("request_id", "call_no").alias("call"),
        "dataset",
        window("requested_at", "1 hour")["start"].alias("hour_start"),
        to_indicator(lit(True)).alias("calls"),
        failed_calls.alias("failed_calls"),
        to_indicator(col("status_code") == THROTTLED_STATUS).alias("throttled_calls"),
        to_indicator(expr(f"landed_at - requested_at > {LATE_AFTER}")).alias(
            "late_calls"
        ),
        failed_calls.cast("double").alias("failure_rate"),
    )


def stream_request_redaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Mask credentials in the request log as it arrives, before anything is stored.

    Appends one row per header to ``request_headers``.
    """
    responses = Estate(spark, source).stream("api_responses", files_per_batch)
    headers = responses.select(
        "request_id",
        "call_no",
        posexplode(redact_headers("headers")).alias("header_no", "header"),
    ).select("request_id", "call_no", "header_no", "header.*")
    return append(Output(spark, output), "request_headers", headers, interval)


def stream_api_error_rates(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Monitor failed, throttled and late API calls per endpoint and hour.

    Upserts into ``api_error_rates``. A late call still counts in the hour in which it was made.
    Redelivered calls are deduplicated against that same hour in ``api_error_rates_counted``.
    """
    responses = Estate(spark, source).stream("api_responses", files_per_batch)
    calls = summarize_calls(responses)
    out = Output(spark, output)
    dedup_key = ["hour_start", "call"]
    return aggregate_deduplicated_stream(
        out,
        "api_error_rates",
        calls,
        interval,
        _HOURLY_KEY,
        _RATE_AGGREGATIONS,
        dedup_key,
    )


def stream_operation_outcomes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track the outcome of long-running operations as their status polls arrive, in any order.

    Upserts into ``operation_outcomes``, which is the only state kept from earlier polls.
    """
    responses = Estate(spark, source).stream("api_responses", files_per_batch)
    polls = summarize_polls(responses)
    out = Output(spark, output)
    outcomes = aggregate_stream(
        out, "operation_outcomes", polls, interval, ["request_id"], POLL_AGGREGATIONS
    )
    return outcomes.select("request_id", "outcome", "last_status", "polls")
