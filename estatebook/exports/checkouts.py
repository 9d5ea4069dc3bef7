"""Export workspaces as templated checkouts with no environment-specific values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    when,
)

from estatebook.definitions.checkouts import START_PATH, read_checkout_files
from estatebook.definitions.main_files import FILE_KEY, get_checkout_texts, is_main_file
from estatebook.exports.items import build_export_files
from estatebook.functions import paths
from estatebook.operators.joins import lookup
from estatebook.session import run_concurrently
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize
from estatebook.sources.tree import publish_tree
from estatebook.templates import copy_activities, reports
from estatebook.templates.family import hide_values
from estatebook.templates.settings import FAMILIES, TEMPLATED_TYPES, family_name


def templated_files(files: DataFrame) -> DataFrame:
    """Replace values with placeholders and bind reports to their models by path.

    Returns every file with its ``treatment``, its ``removed`` values, and a ``warning`` if it was
    copied unchanged because it could not be parsed.
    """
    applied = col("rewrite.applied")
    is_rewritten = size(applied) > 0
    templates = hide_values(files, *FAMILIES).select(
        *files.columns,
        when(is_rewritten, family_name()).alias("treatment"),
        array_size(applied).alias("replaced"),
        when(is_rewritten, col("rewrite.text")).alias("new_text"),
        F.filter("values", lambda entry: array_contains(applied, entry["name"])).alias(
            "removed"
        ),
        col("problem").alias("warning"),
    )
    bindings = reports.bind_to_paths(files).selectExpr(
        *files.columns,
        "IF(outcome = 'rebound', 'report', NULL) AS treatment",
        "relative_path",
        "new_text",
        "problem AS warning",
    )
    passthrough_files = files.filter(~is_main_file(*TEMPLATED_TYPES, reports.ITEM_TYPE))
    return (
        passthrough_files.unionByName(templates, allowMissingColumns=True)
        .unionByName(bindings, allowMissingColumns=True)
        .fillna({"treatment": "copied", "replaced": 0})
        .withColumn(
            "file_bytes", coalesce(col("new_text").cast("binary"), "file_bytes")
        )
    )


def get_extracted_parameters(templated_files: DataFrame) -> DataFrame:
    """Return the ``parameter_values`` rows that restore the values `templated_files` removed."""
    main_files = get_checkout_texts(
        templated_files.filter("replaced > 0"), *TEMPLATED_TYPES
    )
    return main_files.selectExpr(
        "*", "posexplode(removed) AS (place, entry)"
    ).selectExpr(
        "workspace_id",
        "item_path",
        "bigint(place) AS list_pos",
        "entry.name AS parameter_name",
        "entry.value AS parameter_value",
        "entry.type AS parameter_type",
    )


def _to_checkout_layout(files: DataFrame) -> DataFrame:
    """Prefix each workspace's file paths with the start path, unless any already has that prefix."""
    prefixed_files = files.filter(col("file_path").startswith(f"{START_PATH}/"))
    checkouts = prefixed_files.select(
        "workspace_id", lit(True).alias("is_checkout")
    ).distinct()
    path = paths.join(when(isnull("is_checkout"), START_PATH), "file_path").alias(
        "file_path"
    )
    return lookup(files, checkouts, "workspace_id").select(
        "workspace_id", path, expr("string(NULL) AS item_id"), "file_bytes"
    )


def export_templated_checkouts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    workspaces: Sequence[str] | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Export every workspace as a ready-to-commit checkout and save the extracted parameters.

    Writes the directory trees as a new version of ``checkouts``. Publishes ``templated_files``
    (with unparsable files flagged), ``not_exported`` and ``parameter_values``, which
    `release_build` reads when given this output as its ``settings``. ``workspaces`` lists the ids
    to export, and ``checkout`` points to a previously exported tree to use instead of the catalog.
    """
    estate = Estate(spark, source)
    sink = Output(spark, output)
    if checkout is None:
        exported = materialize(build_export_files(estate, workspaces=workspaces))
        sink.publish("not_exported", exported.filter("problem IS NOT NULL"), lit(True))
        files = exported.filter("problem IS NULL").select(
            *FILE_KEY, "item_id", "file_bytes"
        )
        files = files.withColumn("file_path", paths.join(lit(START_PATH), "file_path"))
    else:
        files = _to_checkout_layout(
            read_checkout_files(estate, checkout, workspaces=workspaces, reused=True)
        )

    published = sink.publish(
        "templated_files", templated_files(files), isnotnull("warning")
    )
    run_concurrently(
        spark,
        partial(sink.publish, "parameter_values", get_extracted_parameters(published)),
        partial(
            publish_tree,
            sink,
            "templated_files",
            published,
            f"{sink.location}/checkouts",
        ),
    )

    has_fixed_layout = ~col("treatment").isin(copy_activities.FAMILY.name, "report")
    sha256 = when(has_fixed_layout, sha2("file_bytes", 256)).alias("sha256")
    return published.select(
        *FILE_KEY,
        "item_id",
        "treatment",
        "replaced",
        "relative_path",
        sha256,
        "new_text",
    )
