"""Build a release from templated checkouts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_count,
    when,
    zeroifnull,
)

from estatebook.definitions.checkouts import (
    ITEM_FOLDER_KEY,
    START_PATH,
    read_checkout_files,
    to_definition_json,
    should_pack,
    select_item_files,
    collect_packed_files,
)
from estatebook.definitions.main_files import FILE_KEY, MAIN_FILES, is_main_file
from estatebook.plans.deploy import plan_deployment
from estatebook.session import run_concurrently
from estatebook.sources.estate import Estate, filter_by_workspaces
from estatebook.sources.output import Output
from estatebook.templates import reports
from estatebook.templates.family import render, read_parameter_values
from estatebook.templates.settings import FAMILIES, TEMPLATED_TYPES
from estatebook.templates.substitution import PLACEHOLDER_PATTERN


def release_files(
    files: DataFrame,
    parameter_values: DataFrame,
    items: DataFrame,
    workspaces: DataFrame,
    service_root: str = reports.SERVICE_ROOT,
) -> DataFrame:
    """Render templates and rebind reports, returning all files with the outcome for each.

    Only templates and report bindings go through a join; all other files bypass it.
    """
    rendered_text = col("rewrite.text")
    templates = render(files, parameter_values, *FAMILIES).select(
        *FILE_KEY,
        coalesce(rendered_text.cast("binary"), "file_bytes").alias("file_bytes"),
        (rendered_text != col("text")).alias("rendered"),
        regexp_count(rendered_text, lit(PLACEHOLDER_PATTERN)).alias(
            "open_placeholders"
        ),
    )
    bindings = reports.bind_to_connections(
        files, items, workspaces, service_root
    ).select(
        *FILE_KEY,
        coalesce(col("new_text").cast("binary"), "file_bytes").alias("file_bytes"),
        col("outcome").alias("report_outcome"),
    )
    passthrough_files = files.filter(~is_main_file(*TEMPLATED_TYPES, reports.ITEM_TYPE))
    rewritten_files = templates.unionByName(bindings, allowMissingColumns=True)
    return passthrough_files.unionByName(rewritten_files, allowMissingColumns=True)


def assemble_release(
    plan: DataFrame, files: DataFrame, start_path: str = START_PATH
) -> DataFrame:
    """Attach the packed `release_files` to each plan step, or a ``hold_reason`` if it is not ready."""
    is_binding = col("relative_path") == MAIN_FILES[reports.ITEM_TYPE]
    item_folders = (
        select_item_files(files, start_path)
        .groupBy(*ITEM_FOLDER_KEY)
        .agg(
            count_if("rendered").cast("int").alias("rendered_files"),
            zeroifnull(F.sum("open_placeholders"))
            .cast("int")
            .alias("open_placeholders"),
            F.max(when(is_binding, col("report_outcome"))).alias("report_outcome"),
            collect_packed_files(should_pack()).alias("definition_files"),
        )
    )
    hold_reason = (
        when(col("action") == "skip", "no_name_in_platform_file")
        .when(col("open_placeholders") > 0, "open_placeholders")
        .when(col("report_outcome") != "rebound", "report_not_rebound")
    )
    return (
        plan.select(*ITEM_FOLDER_KEY, "step_no", "action", "item_id")
        .join(item_folders, ITEM_FOLDER_KEY)
        .withColumns({"ready": hold_reason.isNull(), "hold_reason": hold_reason})
        .withColumn(
            "definition",
            when(col("ready"), to_definition_json(col("definition_files"))),
        )
        .drop("definition_files")
    )


def release_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    settings: str | None = None,
    start_path: str = START_PATH,
    service_root: str = reports.SERVICE_ROOT,
    workspaces: Sequence[str] | None = None,
) -> DataFrame:
    """Build each workspace's release: apply settings, rebind reports, pack files and plan deployment.

    Publishes ``release``: ready items with their step and definition, and held-back items flagged
    with a reason. ``settings`` names another source or output to read ``parameter_values`` from.
    ``workspaces`` restricts the build to the given workspace IDs.
    """
    estate = Estate(spark, source)
    files = read_checkout_files(estate, checkout, start_path, workspaces, reused=True)
    items = filter_by_workspaces(estate.catalog_items, workspaces)
    parameter_values = filter_by_workspaces(
        read_parameter_values(estate, settings), workspaces
    )
    plan, rewritten_files = run_concurrently(
        spark,
        partial(plan_deployment, files, items, start_path),
        partial(
            release_files,
            files,
            parameter_values,
            items,
            estate.workspaces,
            service_root,
        ),
    )
    release = assemble_release(plan, rewritten_files, start_path)
    published = Output(spark, output).publish("release", release, ~col("ready"))
    return published.drop("hold_reason", "definition")
