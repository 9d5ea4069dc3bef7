"""Candidate pair generation by joining sets on their rarest shingles.

Two similar sets must share a shingle in their *prefixes*, the leading elements of each ordered set.
The smaller set of a pair needs only a shorter prefix, called the *indexed* prefix.

Every prefix posting has a ``component``, and only cross-component pairs are generated. Postings in
the same component are never paired, even as intermediate join rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    struct,
)

from estatebook.llm.jaccard.bounds import Threshold
from estatebook.llm.jaccard.frequencies import PARITY_WORDS
from estatebook.operators.joins import lookup

_BUNDLE_KEY = ["rank", "tag"]
PAIR_KEY = ["doc_id", "other_id"]


def build_prefix_postings(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one row per bundle in each set's prefix. Each set starts as its own component."""
    size = col("size")
    prefix = F.filter(
        "bundles",
        lambda bundle: threshold.is_within_reach(size - bundle["start"], size),
    )
    return sets.select("doc_id", "size", "typicality", inline(prefix)).select(
        *_BUNDLE_KEY,
        "doc_id",
        "size",
        "typicality",
        (size - col("start")).alias("remaining"),
        threshold.is_met(size - col("start"), size, size).alias("indexed"),
        col("doc_id").alias("component"),
    )


def pairs_per_posting(postings: DataFrame) -> float:
    """Return the join fan-out of `generate_all_candidates`, in rows examined per posting."""
    component_counts = postings.groupBy(*_BUNDLE_KEY, "component").agg(
        count("*").alias("probing"), count_if("indexed").cast("double").alias("indexed")
    )
    pair_count = expr("sum(probing) * sum(indexed) - sum(probing * indexed) AS pairs")
    bundle_counts = component_counts.groupBy(*_BUNDLE_KEY).agg(
        pair_count, F.sum("probing").alias("postings")
    )
    return bundle_counts.selectExpr("sum(pairs) / sum(postings)").first()[0] or 0.0


def generate_all_candidates(
    postings: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the distinct cross-component pairs that pass the length and positional filters.

    Texts generated from the same template share even their rarest shingles. Comparing parity
    bitmaps within the join prunes these false positives before any pairs are shuffled.
    """
    bundle_flags = postings.groupBy(*_BUNDLE_KEY).agg(
        expr("min(component) < max(component) AS mixed")
    )
    postings = lookup(postings, bundle_flags.filter("mixed"), _BUNDLE_KEY, "left_semi")
    summaries = sets.select("doc_id", struct("shared", "parities").alias("summary"))
    postings = lookup(postings, summaries, "doc_id", "inner")
    index = postings.filter("indexed").select(
        *_BUNDLE_KEY,
        col("component").alias("cell"),
        _other_doc_struct(),
        col("summary").alias("theirs"),
    )
    index_keys = index.select(*_BUNDLE_KEY, "cell").distinct()
    probes = lookup(postings, index_keys, _BUNDLE_KEY, "inner").filter(
        "cell != component"
    )
    matches = lookup(probes, index, [*_BUNDLE_KEY, "cell"], "inner")
    is_other_smaller = (
        "other.size < size OR other.size = size AND other.doc_id < doc_id"
    )
    return _select_distinct_pairs(
        matches.filter(is_other_smaller).filter(
            _passes_length_and_position_filters(threshold)
            & _passes_parity_filter(threshold)
        )
    )


def generate_hub_candidates(
    postings: DataFrame, threshold: Threshold, rejected_pairs: DataFrame
) -> DataFrame:
    """Return at most one pair per set that is likely to connect it to a large component.

    A bundle's hub is the set with the highest ``typicality`` that has the bundle in its prefix.
    Among near-duplicates, this is the one with the fewest edits. Each set is paired with its
    highest-scoring hub, excluding ``rejected_pairs``.
    """
    hubs = postings.groupBy(*_BUNDLE_KEY).agg(F.max(_other_doc_struct()).alias("other"))
    matches = lookup(postings, hubs, _BUNDLE_KEY, "inner").filter(
        "other.component != component"
    )
    hub_pairs = matches.filter(_passes_length_and_position_filters(threshold)).select(
        "doc_id", col("other.doc_id").alias("other_id"), "other.typicality"
    )
    symmetric_rejected = rejected_pairs.select(*PAIR_KEY).union(
        rejected_pairs.select(*reversed(PAIR_KEY))
    )
    new_pairs = lookup(hub_pairs.distinct(), symmetric_rejected, PAIR_KEY, "left_anti")
    best_hub = F.max(struct("typicality", col("other_id").alias("doc_id"))).alias(
        "other"
    )
    return _select_distinct_pairs(new_pairs.groupBy("doc_id").agg(best_hub))


def _other_doc_struct() -> Column:
    return struct("typicality", "doc_id", "size", "remaining", "component").alias(
        "other"
    )


def _passes_length_and_position_filters(threshold: Threshold) -> Column:
    """Check the length and positional filters. Shingles before the first match cannot overlap."""
    sizes = col("size"), col("other.size")
    max_overlap = least("remaining", "other.remaining")
    passes_length_filter = threshold.is_within_reach(least(*sizes), greatest(*sizes))
    return passes_length_filter & threshold.is_met(max_overlap, *sizes)


def _passes_parity_filter(threshold: Threshold) -> Column:
    """Check the overlap bound implied by the Hamming distance between the parity bitmaps."""
    xor_exprs = (
        f"summary.parities[{word}] ^ theirs.parities[{word}]"
        for word in range(PARITY_WORDS)
    )
    hamming_distance = sum(bit_count(expr(xor_expr)) for xor_expr in xor_exprs)
    twice_max_overlap = expr("summary.shared + theirs.shared") - hamming_distance
    return threshold.is_met(twice_max_overlap, 2 * col("size"), 2 * col("other.size"))


def _select_distinct_pairs(matches: DataFrame) -> DataFrame:
    id_columns = "doc_id", "other.doc_id"
    return (
        matches.select(least(*id_columns), greatest(*id_columns))
        .toDF(*PAIR_KEY)
        .distinct()
    )
