"""Cross-family jobs to capture settings, find unresolved placeholders and check round trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import (
    FILE_KEY,
    select_case,
    extract_from_deployed_items,
    is_main_file,
    explode_with_problems,
)
from estatebook.functions.encoding import utf8_text
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.templates import copy_activities, dataflows, models, notebooks
from estatebook.templates.family import hide_values, render, read_parameter_values
from estatebook.templates.substitution import PLACEHOLDER_PATTERN

FAMILIES = (models.FAMILY, notebooks.FAMILY, copy_activities.FAMILY, dataflows.FAMILY)
TEMPLATED_TYPES = tuple(family.item_type for family in FAMILIES)


def family_name() -> Column:
    """Return the template family name for each row's ``item_type``."""
    names_by_type = {family.item_type: family.name for family in FAMILIES}
    return select_case(col("item_type"), names_by_type).alias("family")


def open_placeholders(files: DataFrame, parameter_values: DataFrame) -> DataFrame:
    """Count the placeholders remaining in each text file after the templates are rendered."""
    rendered = render(files, parameter_values, *FAMILIES).select(
        *FILE_KEY, family_name(), "rewrite.text"
    )
    other_files = files.filter(~is_main_file(*TEMPLATED_TYPES)).select(
        *FILE_KEY, lit("other"), utf8_text(col("file_bytes"))
    )
    placeholder_names = explode(regexp_extract_all("text", lit(PLACEHOLDER_PATTERN)))
    return (
        rendered.union(other_files)
        .withColumn("placeholder_name", placeholder_names)
        .groupBy(*FILE_KEY, "placeholder_name", "family")
        .agg(count("*").cast("int").alias("occurrences"))
    )


def check_round_trips(files: DataFrame) -> DataFrame:
    """Convert each file to a template, render it with its own values and compare to the original.

    Data-movement definitions are excluded because they are edited by position, not by text search.
    """
    families = models.FAMILY, notebooks.FAMILY, dataflows.FAMILY
    text = col("text")
    template = col("rewrite.text")
    restored = col("restored")
    fill_args = template, col("item_name"), col("values")
    rendered_by_type = {
        family.item_type: family.fill(*fill_args)["text"] for family in families
    }
    texts = hide_values(files, *families).filter("text IS NOT NULL")
    texts = texts.withColumn(
        "restored", select_case(col("item_type"), rendered_by_type)
    )
    outcome = (
        when(template == text, "untouched")
        .when(restored == text, "restored")
        .otherwise("altered")
    )
    return texts.select(
        *FILE_KEY,
        family_name(),
        outcome.alias("outcome"),
        when(outcome == "altered", restored).alias("restored_text"),
    )


def unresolved_placeholders(
    spark: SparkSession,
    source: str,
    checkout: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Before a release, find the placeholders that each workspace's settings leave unresolved."""
    estate = Estate(spark, source)
    return open_placeholders(
        read_checkout_files(estate, checkout), read_parameter_values(estate, settings)
    )


def placeholder_round_trip(
    spark: SparkSession, source: str, checkout: str | None = None
) -> DataFrame:
    """Check which files a templating round trip would alter."""
    return check_round_trips(read_checkout_files(Estate(spark, source), checkout))


def capture_release_settings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Collect the environment-specific values of all deployed items into one settings table.

    Publishes ``release_settings``; items whose main file cannot be parsed are quarantined.
    """
    estate = Estate(spark, source)
    extractors = {family.item_type: family.values for family in FAMILIES}
    extracted = extract_from_deployed_items(
        estate.catalog_items, estate.item_definitions, extractors
    )
    parameter_columns = ("parameter_name", "parameter_value", "parameter_type")
    distinct_settings = array_distinct(
        transform("found", lambda entry: entry.dropFields("path"))
    )
    settings = extracted.select(
        "item_id",
        explode_with_problems(distinct_settings).alias(*parameter_columns),
        "workspace_id",
        "item_type",
        "file_path",
        "problem",
    )
    return (
        Output(spark, output)
        .publish_valid("release_settings", settings)
        .drop("file_path")
    )
