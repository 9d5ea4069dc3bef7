"""Column expressions for ``/``-separated relative paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    array_repeat,
    array_size,
    call_function,
    concat,
    concat_ws,
    left,
    length,
    lit,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

_GLOB_TOKEN_PATTERN = re.compile(r"\[(!?+)(.[^\]]*)\]|.", re.DOTALL)
_GLOB_WILDCARDS = {"*": ".*", "?": "."}


def is_safe(path: Column) -> Column:
    """Check that the path has no empty or ``..`` segments, to prevent path traversal."""
    delimited = concat(lit("/"), path, lit("/"))
    return path.isNotNull() & ~(delimited.contains("//") | delimited.contains("/../"))


def join(directory: Column | str, name: Column | str) -> Column:
    """Return ``directory/name``, just the name for a null directory, or null for a null name."""
    return concat(concat_ws("/", directory, lit("")), name)


def basename(path: Column | str) -> Column:
    """Return the text after the last ``/``."""
    return substring_index(path, "/", -1)


def extension(path: Column | str) -> Column:
    """Return the text after the last ``.``."""
    return substring_index(path, ".", -1)


def parent(path: Column | str) -> Column:
    """Return the text before the last ``/``, or an empty string if there is no ``/``."""
    return left(path, length(path) - length(basename(path)) - 1)


def below(path: Column | str, directory: Column | str) -> Column:
    """Strip the ``directory/`` prefix from a path, which must start with it."""
    return substr(path, length(directory) + 2)


def ancestors(path: Column) -> Column:
    """Return the ancestor directories, outermost first: ``a/b/c`` gives ``[a, a/b]``."""
    segments = split(path, "/")
    return transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda _, index: call_function("substring_index", path, lit("/"), index + 1),
    )


def relative(origin: Column, target: Column) -> Column:
    """Return the relative path from one directory to another, such as ``../../models/Sales``."""
    origin_segments = split(origin, "/")
    target_segments = split(target, "/")
    matches = array_append(
        zip_with(origin_segments, target_segments, lambda a, b: a.eqNullSafe(b)), False
    )
    common_length = (array_position(matches, False) - 1).cast("int")
    parent_segments = array_repeat(
        lit(".."), array_size(origin_segments) - common_length
    )
    child_segments = F.slice(
        target_segments, common_length + 1, array_size(target_segments)
    )
    return when(origin == target, ".").otherwise(
        array_join(concat(parent_segments, child_segments), "/")
    )


def matches_glob(path: Column, pattern: str) -> Column:
    """Match the whole path against a glob (``*``, ``?``, ``[...]``); ``*`` also matches ``/``."""

    def translate(token: re.Match) -> str:
        negated, char_class = token.groups()
        if char_class is None:
            return _GLOB_WILDCARDS.get(token[0], re.escape(token[0]))
        ranges = "-".join(re.escape(part) for part in char_class.split("-"))
        return f"[^{ranges}]" if negated else f"[{ranges}]"

    return path.rlike(rf"(?s)\A{_GLOB_TOKEN_PATTERN.sub(translate, pattern)}\z")
