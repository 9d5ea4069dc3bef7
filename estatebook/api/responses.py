"""Parse response bodies in the ``api_responses`` call log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from estatebook.functions import json
from estatebook.functions.evaluation import evaluate_once

# Sort key that orders calls chronologically, with deterministic tie-breaking.
CALL_ORDER = ("requested_at", "request_id", "call_no")


def parse_calls(responses: DataFrame, *datasets: str) -> DataFrame:
    """Filter to ``datasets`` and add ``document``: a successful call's JSON object, or null."""
    document = when(col("ok"), json.parse_object(col("body")))
    return responses.filter(col("dataset").isin(*datasets)).withColumn(
        "document", evaluate_once(document)
    )


def get_successful_responses(responses: DataFrame, dataset: str) -> DataFrame:
    """Return the dataset's `parse_calls` rows that have a non-null ``document``."""
    return parse_calls(responses.filter("ok"), dataset).filter("document IS NOT NULL")
