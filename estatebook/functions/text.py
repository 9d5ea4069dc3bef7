"""Regular expression helpers where the input or the pattern is a column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    zip_with,
)

# Matches one identifier character: any Unicode letter or digit, or an underscore.
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null. The group must not match the empty string."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def extract_all_groups(text: Column, pattern: str, *names: str) -> Column:
    """Return all non-overlapping matches as an array of structs with one named field per group."""
    regex = lit(pattern)
    groups = [
        regexp_extract_all(text, regex, group_index).alias(name)
        for group_index, name in enumerate(names, start=1)
    ]
    return arrays_zip(*groups)


def replace_matches(
    text: Column, pattern: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace all matches in a single pass, keeping any match whose replacement is null.

    The pattern must not match the empty string.
    """

    def append_replacement(prefix: Column, match: Column) -> Column:
        return concat_ws("", prefix, coalesce(replacement(match), match))

    matches = regexp_extract_all(text, pattern, 0)
    return array_join(zip_with(split(text, pattern), matches, append_replacement), "")


def escape_pattern(text: Column) -> Column:
    """Escape text for use as a literal in a regex pattern."""
    return concat(lit(r"\Q"), replace(text, lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E"))


def escape_replacement(text: Column) -> Column:
    """Escape ``$`` and backslashes so that a regex replacement inserts the text literally."""
    return regexp_replace(text, r"[\\$]", r"\\$0")


def escape_xml(text: Column) -> Column:
    """Escape text for use as XML element content."""
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return text
