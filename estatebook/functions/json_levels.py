"""Compute JSON nesting depth with Spark expressions, without recursion or a stack.

The text is split into *segments*, each running from one bracket up to the next. A segment's depth
is the number of opening brackets so far minus the number of closing brackets. Both counts derive
from its overall index and its rank among opening or closing segments, so no running total is
needed. The cost is that of sorting the segments, regardless of depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    element_at,
    format_string,
    json_object_keys,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from estatebook.functions.evaluation import let

# Maximum nesting levels per `split_by_depth` chunk. Far deeper than any JSON path in use.
LEVELS_PER_CHUNK = 100

_STRING_PATTERN = r'"(?>[^"\\]+|\\.?)*+"?'
_SEGMENT_PATTERN = rf'(?s)[\[\]{{}}](?>[^"\[\]{{}}]+|{_STRING_PATTERN})*+'
_MEMBER_PREFIX_PATTERN = rf"\s*+[{{,]\s*+({_STRING_PATTERN})\s*+:\s*+"
_OPENS_CONTAINER_SQL = "left(one.text, 1) IN ('[', '{')"

# One ``(place, depth, text)`` struct per segment of ``document``, unordered; ``place`` is its index.
_SEGMENTS_SQL = f"""transform(
    array(transform(
        regexp_extract_all(document, r'{_SEGMENT_PATTERN}', 0), (text, place) -> struct(place, text))),
    cut -> concat(
        transform(filter(cut, one -> {_OPENS_CONTAINER_SQL}), (one, rank) ->
            named_struct('place', one.place, 'depth', 2 * rank - one.place + 1, 'text', one.text)),
        transform(filter(cut, one -> NOT {_OPENS_CONTAINER_SQL}), (one, rank) ->
            named_struct('place', one.place, 'depth', one.place - 2 * rank - 1, 'text', one.text)))
)[0]"""

_SPLIT_BY_DEPTH_SQL = f"""document -> array_join(sort_array(flatten(transform({_SEGMENTS_SQL}, one -> CASE
    WHEN {_OPENS_CONTAINER_SQL} AND one.depth % {LEVELS_PER_CHUNK} = 0
        THEN array(struct(one.depth DIV {LEVELS_PER_CHUNK}, one.place, ',' || one.text AS text))
    WHEN NOT {_OPENS_CONTAINER_SQL} AND (one.depth + 1) % {LEVELS_PER_CHUNK} = 0
        THEN array(struct(one.depth DIV {LEVELS_PER_CHUNK} + 1, one.place, left(one.text, 1) AS text),
                   struct(one.depth DIV {LEVELS_PER_CHUNK}, one.place, '[]' || substr(one.text, 2) AS text))
    ELSE array(struct(one.depth DIV {LEVELS_PER_CHUNK}, one.place, one.text AS text))
END))).text, '')"""

# Mask all nested containers with zeros, preserving the document's length.
_FLATTEN_SQL = f"""document -> lpad(array_join(transform(sort_array({_SEGMENTS_SQL}), one -> CASE
    WHEN one.place = 0 OR one.depth = 0 THEN one.text
    WHEN one.depth = 1 THEN '0' || substr(one.text, 2)
    ELSE repeat('0', length(one.text))
END), ''), length(document))"""


def split_by_depth(text: Column) -> Column:
    """Split text that starts with a bracket into chunks at most `LEVELS_PER_CHUNK` levels deep.

    Each container that starts a chunk is replaced by an empty array and appended after a comma.
    As a list of values, the result is well-formed if and only if the input is, and is shallow
    enough for any parser to validate.
    """
    return let(text, _SPLIT_BY_DEPTH_SQL)


def replace_member(text: Column, name: str, value_json: Column) -> Column:
    """Replace one member's value in a well-formed JSON object, preserving all other characters.

    For duplicate keys, the last occurrence is replaced, since that is the one a parser uses. If
    the key is missing, the text is unchanged.
    """

    def has_target_key(member: Column) -> Column:
        key = regexp_extract(member, _MEMBER_PREFIX_PATTERN, 1)
        return json_object_keys(format_string("{%s:0}", key))[0] == name

    def replace_last_value(members: Column) -> Column:
        end = length(array_join(members, ""))
        value_length = length(
            regexp_replace(element_at(members, -1), rf"\A{_MEMBER_PREFIX_PATTERN}", "")
        )
        edited = overlay(text, value_json, end - value_length + 1, value_length)
        return when(size(members) > 0, edited).otherwise(text)

    def slice_to_last_match(members: Column) -> Column:
        match_positions = transform(
            members, lambda member, index: when(has_target_key(member), index + 1)
        )
        return F.slice(members, 1, coalesce(array_max(match_positions), lit(0)))

    member_pattern = lit(rf"\G{_MEMBER_PREFIX_PATTERN}(?:{_STRING_PATTERN}|[^\s,}}]+)")
    members = regexp_extract_all(let(text, _FLATTEN_SQL), member_pattern, 0)
    return let(let(members, slice_to_last_match), replace_last_value)
