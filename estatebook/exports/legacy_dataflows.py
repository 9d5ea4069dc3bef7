"""Export first-generation dataflows, each of which is a single JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, when

from estatebook.api.legacy_dataflows import (
    MODEL_FILE,
    get_latest_per_dataflow,
    get_listed_dataflows,
)
from estatebook.api.responses import get_successful_responses
from estatebook.exports.publishing import publish_files
from estatebook.functions import json, paths
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output


def build_model_files(responses: DataFrame) -> DataFrame:
    """Return each listed dataflow with its latest definition as compact JSON, or a ``problem``."""
    definitions = get_latest_per_dataflow(
        get_successful_responses(responses, "legacy_definition"), col("body")
    )
    path = concat("dataflow_name", lit(MODEL_FILE))
    problem = when(~paths.is_safe(path), "refused").when(
        isnull("body"), "no_definition"
    )
    return lookup(get_listed_dataflows(responses), definitions, "dataflow_id").select(
        "workspace_id",
        "dataflow_name",
        "dataflow_id",
        path.alias("file_path"),
        problem.alias("problem"),
        when(problem.isNull(), json.compact(col("body")))
        .cast("binary")
        .alias("file_bytes"),
    )


def export_legacy_dataflows(
    spark: SparkSession, source: str, output: str | None = None, tree: str | None = None
) -> DataFrame:
    """Export each first-generation dataflow as a single-line ``model.json`` file.

    Publishes ``exported_legacy_dataflows``, flagging dataflows that cannot be exported.
    """
    files = build_model_files(Estate(spark, source).api_responses)
    published = publish_files(
        Output(spark, output), "exported_legacy_dataflows", files, tree
    )
    return published.withColumns(
        {
            "outcome": coalesce("problem", lit("exported")),
            "file_text": col("file_bytes").cast("string"),
        }
    ).drop("problem", "file_bytes")
