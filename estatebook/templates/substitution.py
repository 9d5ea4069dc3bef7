"""Sequential text substitution, implemented as column expressions over arrays of named values.

A *setting* is a struct with ``name``, ``value`` and ``type`` fields. A *rewrite* is a struct of the
resulting ``text`` and the names of the settings that were ``applied``. Each substitution runs on
the output of the previous one.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from estatebook.functions.evaluation import let
from estatebook.functions.text import escape_replacement

PLACEHOLDER_PATTERN = r"#\{([^{}\r\n]*)\}#"


def placeholder(*name_parts: Column) -> Column:
    """Build a ``#{name}#`` placeholder, joining the name parts with ``_``."""
    return concat(lit("#{"), concat_ws("_", *name_parts), lit("}#"))


def setting(
    name: Column, value: Column, value_type: str = "string", path: Column | None = None
) -> Column:
    """Build a setting struct. For a setting from a JSON document, ``path`` is its location."""
    return struct(name, value, lit(value_type), lit(path)).cast(
        "struct<name string, value string, type string, path string>"
    )


def deduplicate_settings(settings: Column) -> Column:
    """Deduplicate settings by name, keeping each name's first position and last value."""

    def merge_duplicates(sorted_settings: Column) -> Column:
        def get_group_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_settings,
                lambda e, i: ~e["name"].eqNullSafe(
                    get(sorted_settings, i + offset)["name"]
                ),
            )

        first_positions = get_group_boundaries(-1)["place"]
        last_entries = get_group_boundaries(1)["entry"]
        return sort_array(
            arrays_zip(first_positions.alias("place"), last_entries.alias("entry"))
        )["entry"]

    def add_sort_key(entry: Column, index: Column) -> Column:
        return struct(
            entry["name"].alias("name"), index.alias("place"), entry.alias("entry")
        )

    return let(sort_array(transform(settings, add_sort_key)), merge_duplicates)


def replace_literals(
    text: Column,
    settings: Column,
    build_candidates: Callable[[Column], Column],
    build_replacement: Callable[[Column], Column],
) -> Column:
    """For each setting, replace all occurrences of the first candidate literal that matches."""

    def apply_setting(current_text: Column, entry: Column) -> Column:
        first_match = get(
            F.filter(
                build_candidates(entry), lambda literal: current_text.contains(literal)
            ),
            0,
        )
        return replace(current_text, first_match, build_replacement(entry))

    return _fold(text, settings, apply_setting)


def replace_between(
    text: Column,
    settings: Column,
    build_patterns: Callable[[Column], Column],
    build_replacement: Callable[[Column], Column],
) -> Column:
    """For each setting, try its regex patterns in order until one changes the text.

    Each pattern must define the named groups ``before`` and ``after``. In every match, the text
    between them is replaced with the result of ``build_replacement``, treated as a literal.
    """

    def apply_setting(current_text: Column, entry: Column) -> Column:
        escaped_value = escape_replacement(build_replacement(entry))
        template = concat(lit("${before}"), escaped_value, lit("${after}"))
        return aggregate(
            build_patterns(entry),
            current_text,
            lambda acc, pattern: when(
                acc == current_text, regexp_replace(current_text, pattern, template)
            ).otherwise(acc),
            lambda acc: when(acc != current_text, acc),
        )

    return _fold(text, settings, apply_setting)


def _fold(
    text: Column, settings: Column, apply_setting: Callable[[Column, Column], Column]
) -> Column:
    """Apply the settings in order and return the accumulated rewrite.

    ``apply_setting`` returns the new text, or null if the setting does not apply.
    """

    def accumulate(acc: Column, entry: Column) -> Column:
        applied = array_append(acc["applied"], entry["name"])
        return let(
            apply_setting(acc["text"], entry),
            lambda new_text: when(new_text.isNull(), acc).otherwise(
                struct(new_text.alias("text"), applied.alias("applied"))
            ),
        )

    initial = struct(text, array()).cast("struct<text string, applied array<string>>")
    return coalesce(aggregate(settings, initial, accumulate), initial)
