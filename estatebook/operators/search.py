"""Substring search for many literals (needles), using an equi-join instead of testing each one.

A single regular expression captures what the needles have in common: their first characters,
alphabet and suffixes. Its size is bounded regardless of the number of needles. It extracts a few
candidate substrings from each text, and a join then confirms the exact matches.

Needles such as hostnames have different prefixes but common suffixes, so text is scanned in
reverse.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    collect_list,
    explode,
    expr,
    left,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from estatebook.functions.evaluation import let
from estatebook.functions.text import extract_all_groups

# Ordered candidate positions: the offset from the previous one, and the substrings ending there.
CANDIDATES_SCHEMA = "array<struct<gap: int, pieces: array<string>>>"

_SUFFIX_LENGTH = 6
# Maximum distinct suffixes to match literally. Above this, use only per-position character classes.
_MAX_LITERAL_SUFFIXES = 4096


def build_candidate_finder(needles: DataFrame) -> Callable[[Column], Column]:
    """Build a function that finds the positions in a text where a ``needle`` may end.

    The function returns a `CANDIDATES_SCHEMA` column. Needles must be non-empty.
    """
    chars_df = needles.selectExpr(
        "length(needle) AS length",
        "posexplode(regexp_extract_all(reverse(needle), '(?s).', 0))",
    )
    lengths, first_chars, alphabet, *suffix_chars = chars_df.selectExpr(
        "collect_set(length)",
        "collect_set(col) FILTER (WHERE pos = length - 1)",
        "collect_set(col)",
        *(
            f"collect_set(col) FILTER (WHERE pos = {pos})"
            for pos in range(_SUFFIX_LENGTH)
        ),
    ).first()
    if not lengths:
        return lambda text: array().cast(CANDIDATES_SCHEMA)

    suffix_chars, max_length = suffix_chars[: min(lengths)], max(lengths)
    suffix_classes = [_build_char_class(chars) for chars in suffix_chars]
    needle_pattern = (
        f"{''.join(suffix_classes)}{_build_char_class(alphabet)}{{0,{max_length}}}"
    )
    if math.prod(map(len, suffix_chars)) > _MAX_LITERAL_SUFFIXES:
        suffixes = needles.select(
            left(reverse("needle"), lit(len(suffix_classes)))
        ).distinct()
        if (
            len(rows := suffixes.take(_MAX_LITERAL_SUFFIXES + 1))
            <= _MAX_LITERAL_SUFFIXES
        ):
            needle_pattern = (
                f"(?={_build_trie_pattern(text for (text,) in rows)}){needle_pattern}"
            )
    pattern = rf"(?s)\G(.*?(?=({needle_pattern})).)"

    def build_candidate(match: Column, index: Column) -> Column:
        substrings = transform(
            lit(lengths), lambda length: reverse(left(match["ahead"], length))
        )
        filtered = F.filter(
            array_distinct(substrings),
            lambda s: s.rlike(rf"\A{_build_char_class(first_chars)}"),
        )
        # Pad the first gap so that candidates from multiple texts can be concatenated.
        gap = F.length(match["passed"]) + when(index == 0, max_length).otherwise(0)
        return struct(gap.alias("gap"), filtered.alias("pieces"))

    def extract_candidates(reversed_text: Column) -> Column:
        return transform(
            extract_all_groups(reversed_text, pattern, "passed", "ahead"),
            build_candidate,
        )

    def find_candidates(text: Column) -> Column:
        # Prefilter with one cheap search, since most texts contain no matching suffix.
        reversed_text = when(
            text.rlike("".join(suffix_classes[::-1])), reverse(text)
        ).otherwise("")
        return let(reversed_text, extract_candidates).cast(CANDIDATES_SCHEMA)

    return find_candidates


def count_substrings(
    df: DataFrame, keys: Sequence[str], candidates: Column
) -> DataFrame:
    """Count the non-overlapping ``occurrences`` of each candidate substring (``piece``) per row.

    ``keys`` must uniquely identify a row, which limits each group to one row's candidates.
    """
    position = F.sum("place.gap").over(Window.partitionBy(*keys).orderBy("number"))
    positions_df = (
        df.select(*keys, posexplode(candidates).alias("number", "place"))
        .withColumn("position", position)
        .withColumn("piece", explode("place.pieces"))
        .groupBy(*keys, "piece")
        .agg(sort_array(collect_list("position")).alias("positions"))
    )

    def count_non_overlapping(acc: Column, pos: Column) -> Column:
        updated = acc.withField("count", acc["count"] + 1)
        updated = updated.withField("free", pos + F.length("piece"))
        return when(pos >= acc["free"], updated).otherwise(acc)

    result = aggregate(
        "positions", expr("struct(0 AS count, 0L AS free)"), count_non_overlapping
    )
    return positions_df.select(*keys, "piece", result["count"].alias("occurrences"))


def _build_char_class(characters: Iterable[str]) -> str:
    return (
        "["
        + "".join(rf"\x{{{ord(character):x}}}" for character in sorted(characters))
        + "]"
    )


def _build_trie_pattern(texts: Iterable[str]) -> str:
    """Build a trie regex for equal-length strings, so common prefixes are matched only once."""
    branches = [
        _build_char_class(first_char) + _build_trie_pattern(text[1:] for text in group)
        for first_char, group in groupby(
            sorted(filter(None, texts)), key=lambda text: text[0]
        )
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)
