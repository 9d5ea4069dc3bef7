"""Redact credentials in logged request headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, size, transform, when

from estatebook.operators.ranking import first_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output

# Placeholders that replace credentials in the log.
MASK = "***REDACTED***"
BEARER_MASK = "Bearer ***REDACTED***"


def _is_authorization_header(header: Column) -> Column:
    return header["header_name"].rlike(r"(?i)\Aauthorization\z")


def redact_headers(headers: Column | str) -> Column:
    """The headers in their order, with authorization values masked; an empty list for null."""

    def redact_header(header: Column) -> Column:
        mask = when(
            header["header_value"].startswith("Bearer "), BEARER_MASK
        ).otherwise(MASK)
        redacted = header.withField("header_value", mask)
        return when(_is_authorization_header(header), redacted).otherwise(header)

    return coalesce(transform(headers, redact_header), array())


def redact_request_headers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Redact credentials in the request log's headers so the log is safe to share.

    Publishes ``redacted_requests``. Redaction runs first, so tokens never reach shuffle files.
    """
    requests = Estate(spark, source).api_responses.select(
        "request_id", "call_no", redact_headers("headers").alias("headers")
    )
    requests = first_per_key(
        requests, ["request_id", "call_no"], ["call_no"]
    ).withColumn("redacted_count", size(F.filter("headers", _is_authorization_header)))
    return Output(spark, output).publish("redacted_requests", requests)
