"""Extract and template the parameters and source connections in a semantic model's expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    flatten,
    isnotnull,
    lit,
    printf,
    struct,
    transform,
)

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import (
    FILE_KEY,
    MAIN_FILES,
    get_checkout_texts,
    explode_with_problems,
)
from estatebook.functions import paths
from estatebook.functions.text import (
    WORD_CHAR_PATTERN,
    extract_all_groups,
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
    deduplicate_settings,
    placeholder,
    replace_between,
    setting,
)

ITEM_TYPE = "SemanticModel"

# Patterns for the three ways a model can declare a value.
TEXT_PARAMETER_PATTERN = rf'(?U)expression\s+({WORD_CHAR_PATTERN}+)\s*=\s*"([^"]*)"'
CONSTRUCTED_PARAMETER_PATTERN = (
    rf"(?U)expression\s+({WORD_CHAR_PATTERN}+)\s*=\s*(#{WORD_CHAR_PATTERN}+\([^)]*\))"
)
SQL_SOURCE_PATTERN = r'(?U)Sql\.Database\s*\(\s*"([^"]+)"\s*,\s*"([^"]+)"\s*\)'

# Parameter names assigned to the two arguments of a SQL source.
SERVER_PARAMETER = "ServerEndpoint"
DATABASE_PARAMETER = "DatabaseId"

# (prefix, suffix) patterns around a value, in priority order. %1$s is the parameter name.
VALUE_CONTEXTS = (
    (r'expression\s+%1$s\s*=\s*"', r'"'),
    (r'Sql\.Database\s*\(\s*"', r'"\s*,'),
    (r'Sql\.Database\s*\([^"]*"[^"]*"\s*,\s*"', r'"'),
    (r'%1$s\s*=\s*"', r'"'),
    (r"%1$s\s*=\s*'", r"'"),
    (r"expression\s+%1$s\s*=\s*", r""),
)


def values(text: Column) -> Column:
    """Extract the model's settings, excluding placeholders. Duplicate names keep the last value."""
    parameters = concat(
        extract_all_groups(text, TEXT_PARAMETER_PATTERN, "name", "value"),
        extract_all_groups(text, CONSTRUCTED_PARAMETER_PATTERN, "name", "value"),
    )
    sources = transform(
        extract_all_groups(text, SQL_SOURCE_PATTERN, "server", "database"),
        lambda source: array(
            setting(lit(SERVER_PARAMETER), source["server"]),
            setting(lit(DATABASE_PARAMETER), source["database"]),
        ),
    )
    parameters = transform(
        parameters, lambda match: setting(match["name"], match["value"])
    )
    settings = concat(parameters, flatten(sources))
    return deduplicate_settings(
        F.filter(settings, lambda entry: ~entry["value"].like("#{%}#"))
    )


def hide(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that replaces each setting's value with ``#{name}#``."""
    return _replace_values(text, settings, _value, _placeholder)


def fill(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that reverses `hide`, using the last value for duplicate names."""
    return _replace_values(text, deduplicate_settings(settings), _placeholder, _value)


def swap(text: Column, changes: Column) -> Column:
    """Return the text with each value replaced by its ``new_value``."""
    return _replace_values(text, changes, _value, lambda change: change["new_value"])[
        "text"
    ]


def _value(entry: Column) -> Column:
    return entry["value"]


def _placeholder(entry: Column) -> Column:
    return placeholder(entry["name"])


def _replace_values(
    text: Column,
    settings: Column,
    get_old: Callable[[Column], Column],
    get_new: Callable[[Column], Column],
) -> Column:
    templates = [
        f"(?iU)(?<before>{before})%2$s(?<after>{after})"
        for before, after in VALUE_CONTEXTS
    ]

    def build_patterns(entry: Column) -> Column:
        name = escape_pattern(entry["name"])
        value = escape_pattern(get_old(entry))
        return transform(lit(templates), lambda template: printf(template, name, value))

    return replace_between(text, settings, build_patterns, get_new)


FAMILY = TemplateFamily("model", ITEM_TYPE, values, hide, fill, swap)


def model_parameters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Extract the parameters and source connections of every semantic model in every checkout.

    Publishes ``model_parameters``; files that are not UTF-8 are quarantined.
    """
    parameters = transform(
        values(col("text")),
        lambda entry, index: struct(
            entry["name"].alias("parameter_name"),
            entry["value"].alias("parameter_value"),
            index.alias("parameter_no"),
        ),
    )
    texts = get_checkout_texts(
        read_checkout_files(Estate(spark, source), checkout), ITEM_TYPE
    )
    rows = texts.select(*FILE_KEY, explode_with_problems(parameters), "problem")
    return Output(spark, output).publish_valid("model_parameters", rows)


def model_to_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Convert every semantic model to a template by replacing its values with placeholders.

    Publishes ``model_templates``. The source checkouts are not modified; updated copies are
    written to ``tree`` if it is set.
    """
    files = read_checkout_files(Estate(spark, source), checkout)
    templates = rewritten_files(hide_values(files, FAMILY))
    return publish_rewrites(
        Output(spark, output), "model_templates", files, templates, tree
    )


def model_from_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Render every semantic model template with its target workspace's parameter values.

    Publishes ``rendered_models``, plus ``unmatched_settings`` for settings that changed no file.
    """
    estate = Estate(spark, source)
    out = Output(spark, output)
    files = read_checkout_files(estate, checkout)
    parameter_values = read_parameter_values(estate, settings)
    rendered = rewritten_files(
        render(files, parameter_values, FAMILY), "rewrite.applied"
    )
    published = publish_rewrites(out, "rendered_models", files, rendered, tree)

    model_settings = parameter_values.filter(
        isnotnull("parameter_value") & (paths.extension("item_path") == ITEM_TYPE)
    ).withColumn("file_path", paths.join("item_path", lit(MAIN_FILES[ITEM_TYPE])))
    applied = published.select(*FILE_KEY, explode("applied").alias("parameter_name"))
    unmatched = model_settings.join(applied, applied.columns, "left_anti")
    out.publish("unmatched_settings", unmatched.select(*applied.columns, "list_pos"))
    return published.drop("applied")
