"""Extract and template the assignments in a notebook's parameters cell."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from estatebook.definitions.checkouts import read_checkout_files
from estatebook.definitions.main_files import (
    FILE_KEY,
    get_checkout_texts,
    explode_with_problems,
)
from estatebook.functions.evaluation import let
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
    placeholder,
    replace_between,
    replace_literals,
    setting,
)

ITEM_TYPE = "Notebook"

# Start and end markers of the parameters cell.
CELL_START_PATTERN = r"# PARAMETERS CELL \*+\s*\n"
CELL_END_PATTERN = r"# METADATA|# CELL|# MARKDOWN|\z"

# Supported parameter literals and their types, in output order.
LITERAL_PATTERNS = (
    (r'"([^"]*)"', "string"),
    (r'f"([^"]*)"', "string"),
    (r"'([^']*)'", "string"),
    (r"f'([^']*)'", "string"),
    (r"(\d+(?:\.\d+)?)", "numeric"),
    (r"(True|False)", "boolean"),
)

# Opening and closing string delimiters, in priority order.
QUOTES = (('"', '"'), ('f"', '"'), ("'", "'"), ("f'", "'"))

# A string that interpolates other variables is a derived value, not a parameter.
INTERPOLATION_PATTERN = r"\{[^}]+\}"

# A match can start mid-word only right after another match. Enforcing this keeps the search linear.
_NAME_PATTERN = rf"(?:\G|(?<!{WORD_CHAR_PATTERN}))({WORD_CHAR_PATTERN}++)"


def values(text: Column) -> Column:
    """Extract the notebook's settings, ordered by literal pattern and then by position.

    Duplicate names are preserved.
    """

    def extract_assignments(cell: Column, pattern: str, value_type: str) -> Column:
        matches = extract_all_groups(
            cell, rf"(?U){_NAME_PATTERN}\s*=\s*{pattern}", "name", "value"
        )
        return transform(
            matches, lambda match: setting(match["name"], match["value"], value_type)
        )

    settings = let(
        regexp_extract(
            text, rf"(?sU){CELL_START_PATTERN}(.*?)(?:{CELL_END_PATTERN})", 1
        ),
        lambda cell: concat(
            *(extract_assignments(cell, *literal) for literal in LITERAL_PATTERNS)
        ),
    )
    return F.filter(
        settings, lambda entry: ~entry["value"].rlike(INTERPOLATION_PATTERN)
    )


def hide(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite replacing every ``name = value`` with ``name = "#{notebook_name}#"``."""

    def build_candidates(entry: Column) -> Column:
        quoted = array(
            *(_format_assignment(entry, entry["value"], *quotes) for quotes in QUOTES)
        )
        return when(entry["type"] == "string", quoted).otherwise(
            array(_format_assignment(entry, entry["value"]))
        )

    return replace_literals(
        text,
        settings,
        build_candidates,
        lambda entry: _placeholder_assignment(entry, item_name),
    )


def fill(text: Column, item_name: Column, settings: Column) -> Column:
    """Return a rewrite that reverses `hide`, double-quoting strings but not numbers or booleans."""

    def build_assignment(entry: Column) -> Column:
        value = entry["value"]
        quoted = _format_assignment(entry, value, *QUOTES[0])
        return when(entry["type"] == "string", quoted).otherwise(
            _format_assignment(entry, value)
        )

    supported_settings = F.filter(
        settings, lambda entry: entry["type"].isin("string", "numeric", "boolean")
    )
    return replace_literals(
        text,
        supported_settings,
        lambda entry: array(_placeholder_assignment(entry, item_name)),
        build_assignment,
    )


def swap(text: Column, changes: Column) -> Column:
    """Return the text with updated values in the parameters cell.

    Unlike `hide`, this matches whole words only.
    """
    before = rf"""{CELL_START_PATTERN}.*?(?<!{WORD_CHAR_PATTERN})%s\s*=\s*f?(?<quote>["']?)"""
    template = (
        rf"(?sU)(?<before>{before})%s(?<after>\k<quote>(?!{WORD_CHAR_PATTERN}|\.))"
    )

    def build_patterns(change: Column) -> Column:
        name = escape_pattern(change["name"])
        value = escape_pattern(change["value"])
        return array(format_string(template, name, value))

    return replace_between(
        text, changes, build_patterns, lambda change: change["new_value"]
    )["text"]


def _format_assignment(
    entry: Column, value: Column, open_quote: str = "", close_quote: str = ""
) -> Column:
    return concat(entry["name"], lit(f" = {open_quote}"), value, lit(close_quote))


def _placeholder_assignment(entry: Column, item_name: Column) -> Column:
    return _format_assignment(entry, placeholder(item_name, entry["name"]), *QUOTES[0])


FAMILY = TemplateFamily("notebook", ITEM_TYPE, values, hide, fill, swap)


def notebook_parameters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
) -> DataFrame:
    """Extract the string, numeric and boolean parameters from every notebook's parameters cell.

    Publishes ``notebook_parameters``; files that are not UTF-8 are quarantined.
    """
    parameters = transform(
        values(col("text")),
        lambda entry, index: struct(
            index.alias("parameter_no"),
            entry["name"].alias("variable_name"),
            entry["value"].alias("variable_value"),
            entry["type"].alias("parameter_type"),
        ),
    )
    texts = get_checkout_texts(
        read_checkout_files(Estate(spark, source), checkout), ITEM_TYPE
    )
    rows = texts.select(*FILE_KEY, explode_with_problems(parameters), "problem")
    return Output(spark, output).publish_valid("notebook_parameters", rows)


def notebook_to_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
) -> DataFrame:
    """Convert every notebook to a template by replacing its parameter values with placeholders.

    Publishes ``notebook_templates``. The source checkouts are not modified; updated copies are
    written to ``tree`` if it is set.
    """
    files = read_checkout_files(Estate(spark, source), checkout)
    templates = rewritten_files(hide_values(files, FAMILY))
    return publish_rewrites(
        Output(spark, output), "notebook_templates", files, templates, tree
    )


def notebook_from_placeholders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    checkout: str | None = None,
    tree: str | None = None,
    settings: str | None = None,
) -> DataFrame:
    """Render every notebook template with its target workspace's values, formatted by type.

    Publishes ``rendered_notebooks``. The source checkouts are not modified; updated copies are
    written to ``tree`` if it is set.
    """
    estate = Estate(spark, source)
    files = read_checkout_files(estate, checkout)
    rendered = rewritten_files(
        render(files, read_parameter_values(estate, settings), FAMILY)
    )
    return publish_rewrites(
        Output(spark, output), "rendered_notebooks", files, rendered, tree
    )
