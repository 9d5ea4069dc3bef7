"""Flatten responses from any endpoint into cells and infer each dataset's schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from estatebook.api.json_cells import CELL_SCHEMA, explode_cells
from estatebook.api.responses import CALL_ORDER
from estatebook.operators.ranking import first_per_key, with_row_number
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output


def response_cells(responses: DataFrame) -> DataFrame:
    """Flatten successful responses with a JSON object body into one row per record and leaf field.

    Records are the elements of the body's ``value`` array, or the body itself if it has no such
    array. Nested keys are joined with ``_`` and arrays are not exploded. ``place`` is the field's
    position in its record. Rows with a ``problem`` are invalid: they hold a value overwritten by a
    later field of the same name (``name_clash``) or a non-object element (``not_an_object``).
    """
    bodies = responses.where("ok AND body IS NOT NULL").select(
        "dataset", *CALL_ORDER, "body"
    )
    schema = StructType([*bodies.drop("body").schema, *from_arrow_schema(CELL_SCHEMA)])
    deduplicated = first_per_key(bodies, ["request_id", "call_no"], ["call_no"])
    return deduplicated.mapInArrow(explode_cells, schema)


def discover_columns(cells: DataFrame) -> DataFrame:
    """Return all columns observed in each dataset, numbered in first-seen order."""
    by_type = cells.where("problem IS NULL").groupBy(
        "dataset", "column_name", "value_type"
    )
    by_type = by_type.agg(
        count("*").alias("records"),
        F.min(struct(*CALL_ORDER, "record_no", "place")).alias("first_seen"),
    )
    non_null_count = when(col("value_type") != "null", col("records")).otherwise(0)
    column_stats = by_type.groupBy("dataset", "column_name").agg(
        F.sum("records").alias("records"),
        F.sum(non_null_count).alias("filled_records"),
        array_join(sort_array(collect_list("value_type")), ",").alias("value_types"),
        F.min("first_seen").alias("first_seen"),
    )
    return with_row_number(
        column_stats, ["dataset"], ["first_seen"], "column_no", start=0
    ).select(
        "dataset",
        "column_name",
        "column_no",
        "records",
        "filled_records",
        "value_types",
        col("first_seen.requested_at").alias("first_seen_at"),
    )


def flatten_responses(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the nested JSON responses of any endpoint into named cells, without a schema.

    Publishes ``response_cells``, flagging column name collisions and non-object elements.
    """
    cells = response_cells(Estate(spark, source).api_responses).select(
        "request_id",
        "call_no",
        "record_no",
        "column_name",
        "dataset",
        "value_type",
        "value_text",
        "problem",
    )
    return Output(spark, output).publish_valid("response_cells", cells)


def dataset_columns(spark: SparkSession, source: str) -> DataFrame:
    """Infer each endpoint's flattened schema, with record and non-null counts per column."""
    return discover_columns(response_cells(Estate(spark, source).api_responses))
