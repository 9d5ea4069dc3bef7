"""Strict, typed access to potentially malformed JSON.

Documents are parsed once into Spark's variant type. Unlike ``from_json``, this distinguishes the
number ``5`` from the string ``"5"``, and an element of the wrong type does not null its siblings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    expr,
    format_string,
    lit,
    octet_length,
    parse_json,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from estatebook.functions.evaluation import let
from estatebook.functions.json_levels import split_by_depth

_END_SENTINEL = "end of document"
_MAX_NUMBER_LENGTH = 1000
_MAX_NESTING_DEPTH = 1000
_TOO_LARGE_MESSAGE = (
    "JSON too large for Spark: over 128 MB, or with a string of over 20 million characters, "
    "a key of over 50,000 or a number of over 1,000"
)

_VALID_STRING = r'"(?>[^"\\\x00-\x1F]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_DOUBLE_QUOTED = r'"(?>[^"\\]+|\\.)*+"'
_SINGLE_QUOTED = r"'(?>[^'\\]+|\\.)*+'"
_QUOTED = f"{_DOUBLE_QUOTED}|{_SINGLE_QUOTED}"
_BARE_KEY = r"[\p{L}_$][\p{L}\p{M}\p{N}_$]*+"

# True if the wrapped text has enough brackets to exceed the depth limit and fails a quick scan.
_MAY_BE_TOO_DEEP = f"""framed -> octet_length(framed) > {2 * _MAX_NESTING_DEPTH}
    AND octet_length(replace(replace(framed, '['), '{{'))
        < octet_length(framed) - {_MAX_NESTING_DEPTH}
    AND json_array_length(framed || ']]') IS NULL"""

# Empty the strings and truncate the numbers, without affecting whether the text is well-formed.
_SKELETON_SQL = rf"""framed -> regexp_replace(
    regexp_replace(framed, r'\G([^"]*+){_VALID_STRING}', '$1""'), r'(\d{{4}})\d++', '$1')"""

# json_array_length only skips over elements, so it works at any size. However, it is lenient about
# strings and stops at the first bracket that closes the array. So also check that the skeleton has
# only empty strings, and that appending an element increases the count.
_IS_WELL_FORMED = r"""outline -> outline RLIKE r'\A(?>[^"\x27]+|"")*+\z'
    AND json_array_length(outline || ']]') = 2 AND json_array_length(outline || '],0]') = 3"""


def parse(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one well-formed JSON value.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped as the
    first element of an array whose second element must contain the end sentinel after parsing.

    Any nesting depth is supported. Text that exceeds the parser's limit is retried using
    `split_by_depth`, which allows full validation and leaves all values that paths access in place.

    A well-formed document that is too large for a variant fails the job, because treating it as
    malformed would cause silent data loss.
    """

    def parse_wrapped(wrapped: Column) -> Column:
        is_long = octet_length(wrapped) > _MAX_NUMBER_LENGTH
        is_too_large = is_long & let(let(wrapped, _SKELETON_SQL), _IS_WELL_FORMED)

        def unwrap(pair: Column) -> Column:
            has_sentinel = try_variant_get(pair, "$[1][0]", "string") == _END_SENTINEL
            document = when(has_sentinel, get_variant(pair, "$[0]"))
            return document.when(is_too_large, raise_error(_TOO_LARGE_MESSAGE))

        return let(try_parse_json(concat(wrapped, lit("]]"))), unwrap)

    def parse_with_fallback(wrapped: Column) -> Column:
        def try_parse(document: Column, is_first: Column) -> Column:
            candidate = when(is_first, wrapped).when(
                let(wrapped, _MAY_BE_TOO_DEEP), split_by_depth(wrapped)
            )
            return coalesce(document, let(candidate, parse_wrapped))

        return aggregate(expr("array(true, false)"), expr("NULL::variant"), try_parse)

    return let(concat(lit("["), text, lit(f',["{_END_SENTINEL}"')), parse_with_fallback)


def parse_object(text: Column) -> Column:
    """Parse like `parse`, but also return null for arrays and scalars."""
    return when(text.rlike(r"\A\s*\{"), parse(text))


def get_variant(document: Column | str, path: str) -> Column:
    """Return the variant at a path such as ``$.a.b``; SQL null only if the path does not exist."""
    return try_variant_get(document, path, "variant")


def get_string(document: Column | str, path: str) -> Column:
    """Return the string at the path, or null if it is missing or of another type."""
    return _get_typed_value(document, path, "STRING", "string")


def get_integer(document: Column | str, path: str) -> Column:
    """Return the 32-bit integer at the path, or null if missing, too large or of another type."""
    return _get_typed_value(document, path, "BIGINT", "int")


def get_array(document: Column | str, path: str) -> Column:
    """Return the array at the path as an array of variants, or null if there is no array."""
    return try_variant_get(document, path, "array<variant>")


def members(value: Column) -> Column:
    """Convert a JSON object to a map of keys to variants; return null for any other value."""
    return try_variant_get(value, "$", "map<string, variant>")


def get_strings(document: Column | str, **paths: str) -> list[Column]:
    """Return one `get_string` column per keyword argument, aliased to the keyword."""
    return [get_string(document, path).alias(name) for name, path in paths.items()]


def is_object(value: Column) -> Column:
    """Check whether the variant is a JSON object."""
    return schema_of_variant(value).startswith("OBJECT")


def dump(value: Column, pretty: bool = False) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false", "pretty": str(pretty).lower()})


def compact(text: Column) -> Column:
    """Minify well-formed JSON and remove unnecessary escapes from its strings.

    Operates on tokens rather than parsed values to preserve key order and number formatting.
    """
    tokens = regexp_extract_all(text, lit(rf'{_DOUBLE_QUOTED}|[^"\s]+'), 0)
    normalized_tokens = transform(
        tokens,
        lambda token: when(token.contains("\\"), to_json(parse_json(token))).otherwise(
            token
        ),
    )
    return array_join(normalized_tokens, "")


def standardize(text: Column) -> Column:
    """Rewrite hand-edited JSON as standard JSON, leaving other syntax errors unfixed.

    Handles a byte order mark, comments, trailing commas, single quotes and unquoted keys. Every
    pattern matches whole strings first, so string contents are never treated as syntax.
    """
    text = regexp_replace(
        text, rf"(?s)({_QUOTED})|\A\x{{FEFF}}|//[^\r\n]*|/\*.*?\*/", "$1 "
    )
    text = regexp_replace(text, rf"({_QUOTED}|[\[{{,]\s*,)|,(?=\s*[\]}}])", "$1")
    tokens = regexp_extract_all(
        text, lit(rf"(?s){_QUOTED}|{_BARE_KEY}(?:\s*:)?|\s+|."), 0
    )
    return array_join(transform(tokens, _standardize_token), "")


def _standardize_token(token: Column) -> Column:
    unquoted = regexp_replace(token, r"""\A'|'\z|\\(['"])|(\\.)""", "$1$2")
    double_quoted = format_string('"%s"', replace(unquoted, lit('"'), lit(r"\"")))
    return (
        when(token.startswith('"'), regexp_replace(token, r"\\(')|(\\.)", "$1$2"))
        .when(token.like("'%'"), double_quoted)
        .when(token.like("_%:"), regexp_replace(token, _BARE_KEY, '"$0"'))
        .otherwise(token)
    )


def _get_typed_value(
    document: Column | str, path: str, json_type: str, spark_type: str
) -> Column:
    type_matches = schema_of_variant(get_variant(document, path)) == json_type
    return when(type_matches, try_variant_get(document, path, spark_type))
