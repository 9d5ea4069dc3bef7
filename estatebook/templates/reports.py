"""Extract and update a report's semantic model binding (connection string or relative path)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from estatebook.catalog.items import deduplicate_by_name, get_workspace_names
from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import FILE_KEY, parse_checkout_documents
from estatebook.functions import json, paths
from estatebook.functions.json_levels import replace_member
from estatebook.functions.text import extract_first_group
from estatebook.operators.joins import lookup
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.templates.family import write_checkouts

ITEM_TYPE = "Report"

# Base URL of the service and the connection string format for its models.
SERVICE_ROOT = "bi://api.bi.example/v1.0/myorg"
CONNECTION_FORMAT = "Data Source=%s/%s;initial catalog=%s;integrated security=ClaimsToken;semanticmodelid=%s"
BINDING_SCHEMA = "https://schemas.bi.example/report/definition/2.0.0/schema.json"
BINDING_VERSION = "4.0"

_MODEL_NAME_PATTERN = r"initial catalog=([^;]+)"
_MODEL_ID_PATTERN = r"semanticmodelid=([^;]+)"
_MODEL_SUFFIX = ".SemanticModel"


def connection_string(document: Column | str) -> Column:
    """Return the report's connection string, or null if it has none."""
    return json.get_string(document, "$.datasetReference.byConnection.connectionString")


def model_path(document: Column | str) -> Column:
    """Return the relative path to the report's model, or null if it has none."""
    return json.get_string(document, "$.datasetReference.byPath.path")


def connected_model_id(document: Column | str) -> Column:
    """Extract the model ID from the connection string, falling back to the legacy field."""
    connection = connection_string(document)
    legacy_id = json.get_string(
        document, "$.datasetReference.byConnection.pbiModelDatabaseName"
    )
    model_id = coalesce(
        extract_first_group(connection, f"(?i){_MODEL_ID_PATTERN}"), legacy_id
    )
    return when(connection.isNotNull(), model_id)


def bound_model_name(document: Column | str) -> Column:
    """Extract the model name from the model path, falling back to the connection string."""
    name_from_path = substring_index(
        paths.basename(model_path(document)), _MODEL_SUFFIX, 1
    )
    return coalesce(
        name_from_path,
        extract_first_group(connection_string(document), _MODEL_NAME_PATTERN),
    )


def build_connection_string(
    service_root: str, workspace_name: str, model_name: str, model_id: str
) -> Column:
    """Build a connection string from the three named columns, or return null if any is null."""
    parts = workspace_name, model_name, model_id
    connection = format_string(CONNECTION_FORMAT, lit(service_root), *parts)
    return when(concat(*parts).isNotNull(), connection)


def build_connection_binding(connection: Column) -> Column:
    """Build the complete main file for a report bound by the given connection string."""
    by_connection = struct(connection.alias("connectionString")).alias("byConnection")
    binding = struct(
        lit(BINDING_SCHEMA).alias("$schema"),
        lit(BINDING_VERSION).alias("version"),
        struct(by_connection).alias("datasetReference"),
    )
    return when(connection.isNotNull(), json.dump(binding, pretty=True))


def bind_to_paths(files: DataFrame) -> DataFrame:
    """Bind each report to the model folder in its checkout, adding ``outcome`` and ``new_text``.

    Only the value of ``datasetReference`` changes; the rest of the text is preserved exactly.
    """
    directories = files.filter(col("file_path").contains(f"{_MODEL_SUFFIX}/")).select(
        "workspace_id", explode(paths.ancestors(col("file_path"))).alias("directory")
    )
    models = (
        directories.filter(col("directory").endswith(_MODEL_SUFFIX))
        .groupBy("workspace_id", paths.basename("directory").alias("model_folder"))
        .agg(F.min("directory").alias("model_directory"))
    )

    has_path = json.get_variant("document", "$.datasetReference.byPath").isNotNull()
    model_name = btrim(
        extract_first_group(connection_string("document"), _MODEL_NAME_PATTERN),
        lit('"'),
    )
    reports = (
        _parse_reports(files)
        .withColumns({"has_path": has_path, "model_name": when(~has_path, model_name)})
        .withColumn("model_folder", concat("model_name", lit(_MODEL_SUFFIX)))
    )
    outcome = (
        when(isnotnull("problem"), "malformed")
        .when(col("has_path"), "already_by_path")
        .when(isnull("model_name"), "no_model_name")
        .when(isnull("model_directory"), "model_not_found")
        .otherwise("rebound")
    )
    path_reference = expr("to_json(struct(struct(relative_path AS path) AS byPath))")
    rebound_text = replace_member(col("text"), "datasetReference", path_reference)
    new_text = when(isnotnull("relative_path"), rebound_text)
    return (
        lookup(reports, models, ["workspace_id", "model_folder"])
        .withColumn(
            "relative_path", paths.relative(col("item_path"), col("model_directory"))
        )
        .withColumns({"outcome": outcome, "new_text": new_text})
    )


def bind_to_connections(
    files: DataFrame,
    items: DataFrame,
    workspaces: DataFrame,
    service_root: str = SERVICE_ROOT,
) -> DataFrame:
    """Bind each report to its deployed model, adding ``outcome`` and ``new_text``."""
    models = deduplicate_by_name(
        items.filter("item_type = 'SemanticModel'")
    ).selectExpr("workspace_id", "display_name AS model_name", "item_id AS model_id")
    models = lookup(models, get_workspace_names(workspaces), "workspace_id")
    outcome = (
        when(isnotnull("problem"), "malformed")
        .when(isnull("model_name"), "no_model_name")
        .when(isnull("model_id"), "model_not_found")
        .when(isnull("workspace_name"), "unknown_workspace")
        .otherwise("rebound")
    )
    connection = build_connection_string(
        service_root, "workspace_name", "model_name", "model_id"
    )
    reports = _parse_reports(files).withColumn(
        "model_name", bound_model_name("document")
    )
    return (
        lookup(reports, models, ["workspace_id", "model_name"])
        .withColumns({"outcome": outcome, "connection_string": connection})
        .withColumn("new_text", build_connection_binding(col("connection_string")))
    )


def _parse_reports(files: DataFrame) -> DataFrame:
    return parse_checkout_documents(files, ITEM_TYPE, json.parse_object)


def report_bindings(
    spark: SparkSession, source: str, checkout: str | None = None
) -> DataFrame:
    """Extract the workspace and semantic model that every report is connected to."""
    connection = col("connection")
    binding_type = (
        when(isnotnull("problem"), "malformed")
        .when(connection.isNotNull(), "connection")
        .when(model_path("document").isNotNull(), "path")
        .otherwise("none")
    )
    reports = _parse_reports(read_checkout_files(Estate(spark, source), checkout))
    return reports.withColumn("connection", connection_string("document")).select(
        *FILE_KEY,
        binding_type.alias("binding"),
        substring_index(paths.basename(connection), ";", 1).alias("workspace_name"),
        extract_first_group(connection, f"(?i){_MODEL_NAME_PATTERN}").alias(
            "model_name"
        ),
        connected_model_id("document").alias("model_id"),
    )


def rebind_reports_by_path(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Rebind connection-bound reports to the model folder in their checkout, by relative path.

    Publishes ``reports_by_path``, flagging reports that cannot be rebound. The source checkouts
    are not modified; updated copies are written to ``tree`` if it is set.
    """
    files = read_checkout_files(Estate(spark, source), checkout)
    out = Output(spark, output)
    columns = *FILE_KEY, "outcome", "model_name", "relative_path", "new_text"
    rebind_failed = ~col("outcome").isin("rebound", "already_by_path")
    reports = out.publish(
        "reports_by_path", bind_to_paths(files).select(*columns), rebind_failed
    )
    write_checkouts(out, "reports_by_path", files, reports, tree)
    return reports


def rebind_reports_by_connection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
    service_root: str = SERVICE_ROOT,
) -> DataFrame:
    """Rebind every report to the deployed model of the same name in its target workspace.

    Publishes ``reports_by_connection``, flagging reports that cannot be rebound. The source
    checkouts are not modified; updated copies are written to ``tree`` if it is set.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(estate, checkout)
    bindings = bind_to_connections(
        files, estate.catalog_items, estate.workspaces, service_root
    )
    columns = (
        *FILE_KEY,
        "outcome",
        "model_name",
        "model_id",
        "connection_string",
        "new_text",
    )
    reports = out.publish(
        "reports_by_connection", bindings.select(*columns), isnull("new_text")
    )
    write_checkouts(out, "reports_by_connection", files, reports, tree)
    return reports
