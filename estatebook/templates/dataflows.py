"""Extract and parameterize the destinations that a dataflow's queries write to."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    substring_index,
    transform,
    when,
)

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import (
    FILE_KEY,
    get_checkout_texts,
    explode_with_problems,
)
from estatebook.functions.text import (
    WORD_CHAR_PATTERN,
    extract_all_groups,
    extract_first_group,
    escape_pattern,
)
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
    placeholder,
    replace_between,
    replace_literals,
    setting,
)

ITEM_TYPE = "Dataflow"

# Matches the section that defines a query's destination.
SECTION_PATTERN = rf"(?sU)shared\s+({WORD_CHAR_PATTERN}+)_DataDestination\s*=\s*let(.*?)in\s*{WORD_CHAR_PATTERN}+;"

# Maps each ID key in a destination section to its output column.
ID_COLUMNS = {
    "workspaceId": "workspace_ref",
    "lakehouseId": "lakehouse_id",
    "warehouseId": "warehouse_id",
    "semanticModelId": "semantic_model_id",
}


def destinations(text: Column) -> Column:
    """Extract ``(section_no, query_name, <ids>)`` for each section with at least one ID."""

    def parse_section(section: Column, index: Column) -> Column:
        ids = [
            extract_first_group(
                section["body"], rf'(?U){key}\s*=\s*"([a-f0-9-]+)"'
            ).alias(column)
            for key, column in ID_COLUMNS.items()
        ]
        return struct(
            index.alias("section_no"), section["query"].alias("query_name"), *ids
        )

    return F.filter(
        transform(
            extract_all_groups(text, SECTION_PATTERN, "query", "body"), parse_section
        ),
        lambda section: coalesce(
            *(section[name] for name in ID_COLUMNS.values())
        ).isNotNull(),
    )


def values(text: Column) -> Column:
    """Extract the destination IDs as settings named ``<query>_<key>``."""

    def to_settings(section: Column) -> Column:
        return array(
            *(
                setting(concat(section["query_name"], lit(f"_{key}")), section[column])
                for key, column in ID_COLUMNS.items()
            )
        )

    settings = flatten(transform(destinations(text), to_settings))
    return F.filter(settings, lambda entry: entry["value"].isNotNull())


def hide(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that replaces each ID with ``#{dataflow_query_key}#`` throughout the file.

    If several queries share an ID, all occurrences therefore get the first query's placeholder.
    """
    return replace_literals(
        text,
        settings,
        lambda entry: array(_format_assignment(entry, entry["value"])),
        lambda entry: _format_assignment(entry, placeholder(item_name, entry["name"])),
    )


def fill(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that reverses `hide`, using the first value for duplicate names."""
    return replace_literals(
        text,
        F.filter(
            settings,
            lambda entry: entry["name"].rlike(rf"_(?:{'|'.join(ID_COLUMNS)})\z"),
        ),
        lambda entry: array(
            _format_assignment(entry, placeholder(item_name, entry["name"]))
        ),
        lambda entry: _format_assignment(entry, entry["value"]),
    )


def swap(text: Column, changes: Column) -> Column:
    """Return the text with updated IDs. Unlike `hide`, this edits only each query's own section."""
    template = r'(?sU)(?<before>shared\s+%s_DataDestination\s*=\s*let.*?%s\s*=\s*")%s(?<after>")'

    def build_patterns(change: Column) -> Column:
        query = escape_pattern(regexp_replace(change["name"], r"_[^_]*\z", ""))
        return array(
            format_string(
                template, query, _key(change), escape_pattern(change["value"])
            )
        )

    return replace_between(
        text, changes, build_patterns, lambda change: change["new_value"]
    )["text"]


def _key(entry: Column) -> Column:
    return substring_index(entry["name"], "_", -1)


def _format_assignment(entry: Column, value: Column) -> Column:
    return concat(_key(entry), lit(' = "'), value, lit('"'))


FAMILY = TemplateFamily("dataflow", ITEM_TYPE, values, hide, fill, swap)


def dataflow_destinations(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Extract the destination workspace and data store or model of every dataflow query.

    Publishes ``dataflow_destinations``; files that are not UTF-8 are quarantined.
    """
    texts = get_checkout_texts(
        read_checkout_files(Estate(spark, source), checkout), ITEM_TYPE
    )
    destination_type = (
        when(isnotnull("semantic_model_id"), "SemanticModel")
        .when(isnotnull("warehouse_id"), "Warehouse")
        .when(isnotnull("lakehouse_id"), "Lakehouse")
    )
    rows = texts.select("*", explode_with_problems(destinations(col("text")))).select(
        *FILE_KEY,
        "section_no",
        "query_name",
        concat("query_name", lit("_DataDestination")).alias("destination_name"),
        *ID_COLUMNS.values(),
        destination_type.alias("destination_type"),
        "problem",
    )
    return Output(spark, output).publish_valid("dataflow_destinations", rows)


def dataflow_to_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Convert every dataflow to a template by replacing its destination IDs with placeholders.

    Publishes ``dataflow_templates``. The source checkouts are not modified; updated copies are
    written to ``tree`` if it is set.
    """
    files = read_checkout_files(Estate(spark, source), checkout)
    templates = rewritten_files(hide_values(files, FAMILY))
    return publish_rewrites(
        Output(spark, output), "dataflow_templates", files, templates, tree
    )


def dataflow_from_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Render every dataflow template with its target workspace's destination IDs.

    Publishes ``rendered_dataflows``. The source checkouts are not modified; updated copies are
    written to ``tree`` if it is set.
    """
    estate = Estate(spark, source)
    files = read_checkout_files(estate, checkout)
    rendered = rewritten_files(
        render(files, read_parameter_values(estate, settings), FAMILY)
    )
    return publish_rewrites(
        Output(spark, output), "rendered_dataflows", files, rendered, tree
    )
