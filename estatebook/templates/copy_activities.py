"""Extract and parameterize the sources and sinks of nested activities in data pipelines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    lit,
    split,
    struct,
    to_json,
    transform,
    when,
)

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import (
    FILE_KEY,
    parse_checkout_documents,
    explode_with_problems,
)
from estatebook.functions import json
from estatebook.functions.evaluation import let
from estatebook.functions.json_edit import make_edit, apply_edits
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.templates.family import (
    TemplateFamily,
    hide_values,
    publish_rewrites,
    render,
    rewritten_files,
    read_parameter_values,
)
from estatebook.templates.substitution import (
    deduplicate_settings,
    placeholder,
    replace_literals,
    setting,
)

ITEM_TYPE = "DataPipeline"

# JSON path of each field, relative to a nested activity's typeProperties.
FIELD_PATHS = {
    "source_database": "source.datasetSettings.typeProperties.database",
    "source_connection": "source.datasetSettings.externalReferences.connection",
    "sink_name": "sink.datasetSettings.linkedService.name",
    "sink_workspace_id": "sink.datasetSettings.linkedService.properties.typeProperties.workspaceId",
    "sink_artifact_id": "sink.datasetSettings.linkedService.properties.typeProperties.artifactId",
}

# The fields that differ between environments.
TEMPLATED_FIELDS = (
    "source_database",
    "source_connection",
    "sink_workspace_id",
    "sink_artifact_id",
)


def nested_activities(document: Column, *fields: str) -> Column:
    """Extract each nested activity's index, name and ``fields``, and its parent's index and name."""

    def extract_children(activity: Column, index: Column) -> Column:
        def build_child_struct(child: Column, child_index: Column) -> Column:
            json_paths = {
                field: f"$.typeProperties.{FIELD_PATHS[field]}" for field in fields
            }
            return struct(
                index.alias("activity_index"),
                child_index.alias("subactivity_index"),
                json.get_string(activity, "$.name").alias("activity_name"),
                *json.get_strings(child, subactivity_name="$.name", **json_paths),
            )

        children = transform(
            json.get_array(activity, "$.typeProperties.activities"), build_child_struct
        )
        return coalesce(children, array())

    def extract_activities(parsed: Column) -> Column:
        activities = flatten(
            transform(
                json.get_array(parsed, "$.properties.activities"), extract_children
            )
        )
        return when(parsed.isNotNull(), coalesce(activities, array()))

    return let(document, extract_activities)


def field_values(text: Column, field: str) -> Column:
    """Return one field's values across all nested activities, or null if the JSON is malformed."""
    return nested_activities(json.parse(text), field)[field]


def values_with_paths(document: Column) -> Column:
    """Return the settings, named ``<activity>_<subactivity>_<field>``, with their JSON ``path``."""

    def build_settings(subactivity: Column) -> Column:
        path_prefix = format_string(
            "properties.activities.%d.typeProperties.activities.%d.typeProperties.",
            subactivity["activity_index"],
            subactivity["subactivity_index"],
        )
        name_prefix = concat(
            subactivity["activity_name"], lit("_"), subactivity["subactivity_name"]
        )
        return array(
            *(
                setting(
                    concat(name_prefix, lit(f"_{field}")),
                    subactivity[field],
                    path=concat(path_prefix, lit(FIELD_PATHS[field])),
                )
                for field in TEMPLATED_FIELDS
            )
        )

    all_settings = flatten(
        transform(nested_activities(document, *TEMPLATED_FIELDS), build_settings)
    )
    return F.filter(
        all_settings,
        lambda entry: entry["name"].isNotNull() & entry["value"].isNotNull(),
    )


def values(text: Column) -> Column:
    """Return the definition's settings in activity order."""
    return values_with_paths(json.parse(text))


def hide(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that replaces the value at each setting's JSON path with its placeholder."""
    edits = transform(settings, lambda entry: _edit(entry, placeholder(entry["name"])))
    return struct(
        apply_edits(text, edits).alias("text"), settings["name"].alias("applied")
    )


def fill(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that substitutes values for placeholders as plain text.

    If a setting name is duplicated, its last value is used.
    """
    suffix_pattern = rf"_(?:{'|'.join(TEMPLATED_FIELDS)})\z"
    return replace_literals(
        text,
        deduplicate_settings(
            F.filter(settings, lambda entry: entry["name"].rlike(suffix_pattern))
        ),
        lambda entry: array(placeholder(entry["name"])),
        lambda entry: entry["value"],
    )


def swap(text: Column, changes: Column) -> Column:
    """Return the text with the value at each change's JSON path replaced by its ``new_value``."""
    return apply_edits(
        text, transform(changes, lambda change: _edit(change, change["new_value"]))
    )


def _edit(entry: Column, value: Column) -> Column:
    return make_edit(split(entry["path"], r"\."), to_json(value.cast("variant")))


FAMILY = TemplateFamily("copy_activity", ITEM_TYPE, values, hide, fill, swap)


def copy_activity_variables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Extract the source and sink of every nested activity in every data pipeline definition.

    Publishes ``copy_activity_variables``; malformed files are quarantined.
    """
    documents = parse_checkout_documents(
        read_checkout_files(Estate(spark, source), checkout), ITEM_TYPE
    )
    activities = nested_activities(col("document"), *FIELD_PATHS)
    is_complete = concat("activity_name", "subactivity_name", *FIELD_PATHS).isNotNull()
    rows = documents.select(*FILE_KEY, explode_with_problems(activities), "problem")
    rows = rows.withColumn("is_complete", is_complete)
    return Output(spark, output).publish_valid("copy_activity_variables", rows)


def copy_activity_to_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Convert every data pipeline definition to a template, preserving its formatting.

    Publishes ``copy_activity_templates``; malformed files are quarantined. The source checkouts are
    not modified; new ones are written to ``tree``.
    """
    files = read_checkout_files(Estate(spark, source), checkout)
    placeholders = transform("rewrite.applied", lambda name: placeholder(name))
    templates = hide_values(files, FAMILY).withColumn(
        "placeholders", array_join(placeholders, "\n")
    )
    templates = rewritten_files(templates, "placeholders").select(
        *FILE_KEY, "replaced", "placeholders", "new_text", "problem"
    )
    return publish_rewrites(
        Output(spark, output), "copy_activity_templates", files, templates, tree
    )


def copy_activity_from_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Render every data pipeline template with its workspace's databases, connections and sinks.

    Publishes ``rendered_copy_activities``. The source checkouts are not modified; new ones are
    written to ``tree``.
    """
    estate = Estate(spark, source)
    files = read_checkout_files(estate, checkout)
    rendered_files = rewritten_files(
        render(files, read_parameter_values(estate, settings), FAMILY)
    )
    return publish_rewrites(
        Output(spark, output), "rendered_copy_activities", files, rendered_files, tree
    )
