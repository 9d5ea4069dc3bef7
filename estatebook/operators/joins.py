"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, when

_PREFIX_LENGTH = 4
# Bloom filter size in 64-bit words. The false positive rate is about 1 in 15 at five million keys.
_BLOOM_FILTER_WORDS = 1 << 19


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with possibly skewed or null keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the table if its runtime size allows, and otherwise
    splits skewed partitions of ``rows`` across tasks. Skew splitting only applies when both sides
    come directly from a shuffle and no downstream step relies on their partitioning, which rules
    out the common case of a table just aggregated on the join key. Adding a hash of the key to the
    join condition gives the join its own partitioning, so it can always be split.

    The columns of ``rows`` keep their order, followed by the table's non-key columns.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_{key}" for key in keys}
    hash_match = (
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    )
    condition = " AND ".join(
        [hash_match, *(f"{key} = {alias}" for key, alias in aliases.items())]
    )
    joined = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to those matching ``keys``, plus false positives, without shuffling them.

    Use this before an exact join that would otherwise shuffle many rows only to drop them. The
    keys are broadcast as a Bloom filter whose size is bounded regardless of the number of keys.
    """
    key_hash = f"xxhash64({on if isinstance(on, str) else ', '.join(on)})"
    word_idx = f"pmod(shiftright({key_hash}, 18), {_BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = keys.groupBy(expr(f"{word_idx} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_idx} = _word AND (({mask}) & ~_bits) = 0")
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def exclude_rows_with_words(
    rows: DataFrame, words: DataFrame, group: str, text: str
) -> DataFrame:
    """Drop rows whose ``text`` contains any ``word`` listed for their group as a substring.

    Comparing every text with every word in its group would be quadratic in the largest group, so
    matching uses only equi-joins. A short window slides over each distinct text. Where it matches
    a word's prefix, a substring of that word's length is extracted and compared in full. Null texts
    and empty words never match.
    """
    words = words.filter("word != ''").select(group, "word")
    prefixes = words.selectExpr(
        group, f"left(word, {_PREFIX_LENGTH}) AS head", "length(word) AS length"
    )
    widths = prefixes.selectExpr(group, "length(head) AS width").distinct()
    windows = (
        lookup(rows.select(group, text).distinct(), widths, group, "inner")
        .filter(f"length({text}) >= width")
        .selectExpr("*", f"explode(sequence(1, length({text}) - width + 1)) AS start")
        .selectExpr(group, text, "start", f"substr({text}, start, width) AS head")
    )
    candidates = lookup(
        windows, prefixes.distinct(), [group, "head"], "inner"
    ).selectExpr(group, text, f"substr({text}, start, length) AS word")
    excluded = lookup(candidates, words.distinct(), [group, "word"], "left_semi")
    return lookup(rows, excluded, [group, text], "left_anti")


def filter_pairs_sharing_group(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the distinct pairs whose members share a group.

    ``pairs`` has two columns, and ``memberships`` has ``(member, group)`` rows. Each pair is joined
    on the member with fewer groups, which limits fan-out from members of many groups.
    """
    left, right = pairs.columns
    memberships = memberships.distinct()
    group_counts = memberships.groupBy("member").count()
    with_counts = lookup(pairs, group_counts.toDF(left, "left_groups"), left, "inner")
    with_counts = lookup(
        with_counts, group_counts.toDF(right, "right_groups"), right, "inner"
    )

    left_is_smaller = col("left_groups") <= col("right_groups")
    members = when(left_is_smaller, array(left, right)).otherwise(array(right, left))
    ordered = with_counts.select(
        left, right, members[0].alias("member"), members[1].alias("other")
    )
    candidates = lookup(ordered, memberships, "member", "inner")
    other_memberships = memberships.withColumnRenamed("member", "other")
    matched = lookup(candidates, other_memberships, ["other", "group"], "left_semi")
    return matched.select(left, right).distinct()
