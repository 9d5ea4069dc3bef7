"""Track the current state of model refreshes."""

from pyspark.sql import DataFrame, SparkSession

from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.streaming.running import FILES_PER_BATCH, aggregate_stream

_STATE_COLUMNS = ("model_id", "refresh_status", "start_time", "end_time", "error_code")

# Keep each refresh's latest state, along with its first-seen and last-seen timestamps.
REFRESH_AGGREGATIONS = {
    name: f"max_by({name}, last_seen_at)" for name in _STATE_COLUMNS
} | {
    "first_seen_at": "min(first_seen_at)",
    "last_seen_at": "max(last_seen_at)",
}


def stream_refresh_states(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the current state of every refresh from repeated, out-of-order history polls.

    Upserts into ``refresh_states``.
    """
    polls = Estate(spark, source).stream("refreshes", files_per_batch)
    seen_at_exprs = "seen_at AS first_seen_at", "seen_at AS last_seen_at"
    states = polls.selectExpr("refresh_id", *_STATE_COLUMNS, *seen_at_exprs)
    out = Output(spark, output)
    return aggregate_stream(
        out, "refresh_states", states, interval, ["refresh_id"], REFRESH_AGGREGATIONS
    )
