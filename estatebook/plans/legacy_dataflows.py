"""Plan imports of first-generation dataflows, which can be created but never overwritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from estatebook.api.legacy_dataflows import MODEL_FILE, get_listed_dataflows
from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import FILE_KEY
from estatebook.functions import json
from estatebook.functions.encoding import utf8_text
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize

_NAME_KEY = ["workspace_id", "dataflow_name"]


def normalize_models(files: DataFrame) -> DataFrame:
    """Normalize each hand-edited model file to compact JSON, or null if it is not a valid object."""
    standardized_json = col("standard")
    return (
        files.filter(col("file_path").endswith(MODEL_FILE))
        .withColumn("standard", json.standardize(utf8_text(col("file_bytes"))))
        .withColumn("document", json.parse_object(standardized_json))
        .select(
            *FILE_KEY,
            json.get_string("document", "$.name").alias("dataflow_name"),
            when(isnotnull("document"), json.compact(standardized_json)).alias(
                "model_json"
            ),
        )
    )


def plan_imports(models: DataFrame, deployed: DataFrame) -> DataFrame:
    """Assign an import ``action`` to each model file.

    On a name conflict, a deployed dataflow takes precedence, followed by the first file by path.
    """
    candidates = models.select(*_NAME_KEY, "file_path").union(
        deployed.select(*_NAME_KEY, lit(""))
    )
    name_owners = candidates.groupBy(*_NAME_KEY).agg(F.min("file_path").alias("holder"))
    action = (
        when(isnull("dataflow_name"), "invalid")
        .when(col("holder") == col("file_path"), "create")
        .otherwise("conflict")
    )
    return lookup(models, name_owners, _NAME_KEY).select(
        *FILE_KEY, "dataflow_name", action.alias("action"), "model_json"
    )


def deploy_legacy_dataflows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Normalize first-generation dataflow files for import and reject those with name conflicts.

    Publishes ``legacy_imports``, with invalid and conflicting files flagged.
    """
    estate = Estate(spark, source)
    models = materialize(normalize_models(read_checkout_files(estate, checkout)))
    plan = plan_imports(models, get_listed_dataflows(estate.api_responses))
    return Output(spark, output).publish(
        "legacy_imports", plan, col("action") != "create"
    )
