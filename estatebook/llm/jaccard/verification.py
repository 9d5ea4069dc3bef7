"""Verify candidate pairs by applying the suffix filter, then computing the exact overlap."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct

from estatebook.llm.jaccard.bounds import Threshold
from estatebook.llm.words import offsets
from estatebook.operators.joins import lookup

_SUFFIX_PARTS = 16

# A set's bundle ranks, and the cumulative shingle count before each bundle and after the last.
_Suffix = tuple[np.ndarray, np.ndarray]


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Add ``similarity`` to each ``(doc_id, other_id)`` pair, or null if below the threshold."""

    @arrow_udf("double")
    def compute_similarity(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        set_pairs = zip(_unpack_sets(left_sets), _unpack_sets(right_sets))
        return pa.array(
            [_verify_pair(*left, *right, threshold) for left, right in set_pairs],
            pa.float64(),
        )

    set_structs = sets.select(
        "doc_id", struct("size", "bundles.rank", "bundles.weight")
    )
    pairs = lookup(pairs, set_structs.toDF("doc_id", "one"), "doc_id", "inner")
    pairs = lookup(pairs, set_structs.toDF("other_id", "other"), "other_id", "inner")
    return pairs.select(
        "doc_id", "other_id", compute_similarity("one", "other").alias("similarity")
    )


def suffix_overlap_bound(one: _Suffix, other: _Suffix) -> int:
    """Compute an upper bound on the overlap using only a few binary searches.

    Both suffixes are split at the same pivots. Shingles can only match within a segment, so each
    segment contributes at most the smaller of its two shingle counts.
    """
    pivots = one[0][:: len(one[0]) // _SUFFIX_PARTS + 1]
    segment_sizes = [
        np.diff(weight_offsets[np.append(ranks.searchsorted(pivots), len(ranks))])
        for ranks, weight_offsets in (one, other)
    ]
    return int(np.minimum(*segment_sizes).sum())


def count_overlap(one: _Suffix, other: _Suffix) -> int:
    """Count the shingles in the intersection of the two sets."""
    (ranks, weight_offsets), (other_ranks, _) = one, other
    is_common = other_ranks.take(other_ranks.searchsorted(ranks), mode="clip") == ranks
    return int(np.diff(weight_offsets)[is_common].sum())


def _verify_pair(
    size: int, one: _Suffix, other_size: int, other: _Suffix, threshold: Threshold
) -> float | None:
    if not threshold.is_met(suffix_overlap_bound(one, other), size, other_size):
        return None
    overlap = count_overlap(one, other)
    is_similar = threshold.is_met(overlap, size, other_size)
    return overlap / (size + other_size - overlap) if is_similar else None


def _unpack_sets(sets: pa.StructArray) -> Iterator[tuple[int, _Suffix]]:
    sizes, ranks, weights = sets.flatten()
    set_ranges = pairwise(offsets(ranks.value_lengths().to_numpy()).tolist())
    ranks = ranks.flatten().to_numpy()
    weight_offsets = offsets(weights.flatten().to_numpy())
    for size, (start, end) in zip(sizes.to_pylist(), set_ranges):
        yield size, (ranks[start:end], weight_offsets[start : end + 1])
