"""Configuration and usage of first-generation dataflows, which only the legacy endpoints list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from estatebook.api.pages import get_latest_entries
from estatebook.api.responses import CALL_ORDER, get_successful_responses
from estatebook.functions import json
from estatebook.functions.evaluation import evaluate_once
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import last_per_key
from estatebook.sources.estate import Estate

# Suffix appended to a dataflow's name to build the path of its only file.
MODEL_FILE = ".Dataflow/model.json"


def _extract_dataflow_fields(entry: Column) -> list[Column]:
    return json.get_strings(
        entry,
        dataflow_name="$.name",
        dataflow_id="$.objectId",
        description="$.description",
    )


def get_listed_dataflows(responses: DataFrame) -> DataFrame:
    """Return the dataflows in each workspace's latest listing, keeping the last entry per name."""
    entries = get_latest_entries(
        responses, "legacy_dataflows", _extract_dataflow_fields
    )
    valid_entries = entries.dropna(subset=["dataflow_name", "dataflow_id"])
    return last_per_key(
        valid_entries, ["workspace_id", "dataflow_name"], ["list_pos"]
    ).select("workspace_id", "dataflow_name", "dataflow_id", "description")


def get_latest_per_dataflow(responses: DataFrame, *columns: Column) -> DataFrame:
    """Return ``dataflow_id`` and the given columns from the latest response for each dataflow."""
    projected = responses.select(
        col("item_id").alias("dataflow_id"), *CALL_ORDER, *columns
    )
    return last_per_key(projected, ["dataflow_id"], CALL_ORDER).drop(*CALL_ORDER)


def _extract_value_arrays(responses: DataFrame, dataset: str) -> DataFrame:
    values = evaluate_once(json.get_array("document", "$.value"))
    return (
        get_successful_responses(responses, dataset)
        .withColumn("values", values)
        .filter(isnotnull("values"))
    )


def _summarize_runs(responses: DataFrame) -> DataFrame:
    def parse_run(entry: Column, position: Column) -> Column:
        start, status = json.get_strings(entry, start="$.startTime", status="$.status")
        return struct(start, (-position).alias("precedence"), status)

    transactions = _extract_value_arrays(responses, "legacy_transactions")
    latest_run = array_max(F.filter("runs", lambda run: run["start"].isNotNull()))
    return get_latest_per_dataflow(
        transactions.withColumn("runs", transform("values", parse_run)),
        size("runs").alias("run_count"),
        size(F.filter("runs", lambda run: run["status"] == "Failed")).alias(
            "failed_runs"
        ),
        latest_run["start"].alias("last_start"),
        latest_run["status"].alias("last_status"),
    )


def _summarize_sources(responses: DataFrame) -> DataFrame:
    servers = transform(
        "values", lambda entry: json.get_string(entry, "$.connectionDetails.server")
    )
    return get_latest_per_dataflow(
        _extract_value_arrays(responses, "legacy_datasources"),
        size("values").alias("source_count"),
        array_join(sort_array(array_distinct(servers)), ",").alias("servers"),
    )


def legacy_dataflow_config(spark: SparkSession, source: str) -> DataFrame:
    """Build each workspace's first-generation dataflow configuration, keyed by dataflow name.

    These dataflows never belong to a folder, so ``folder_id`` is always empty.
    """
    return get_listed_dataflows(Estate(spark, source).api_responses).withColumn(
        "folder_id", lit("")
    )


def legacy_dataflow_usage(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the data sources and run history of each first-generation dataflow."""
    responses = Estate(spark, source).api_responses
    dataflows = get_listed_dataflows(responses).drop("description")
    usage = lookup(dataflows, _summarize_runs(responses), "dataflow_id")
    return lookup(usage, _summarize_sources(responses), "dataflow_id")
