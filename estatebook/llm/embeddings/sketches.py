"""SimHash sketches (Charikar, 2002): 32-byte signatures for filtering candidate pairs.

Each bit records which side of a random hyperplane a vector lies on, so it differs between two
vectors with probability proportional to their angle. Most vectors that share a lattice cell are
dissimilar, and comparing sketches prunes those pairs before any embeddings are shuffled.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS
# The probability of wrongly rejecting a pair exactly at the similarity threshold.
_FALSE_NEGATIVE_RATE = 1e-6


def sketch(units: np.ndarray) -> np.ndarray:
    """Return the sketch of each row, packed into 64-bit words."""
    return np.packbits(units @ _generate_hyperplanes(units.shape[1]) > 0, axis=1).view(
        np.int64
    )


def are_dissimilar(left_col: str, right_col: str, cosine: float) -> Column:
    """Return whether two sketches rule out a similarity of ``cosine``; false if either is null."""
    bit_counts = (
        f"bit_count({left_col}[{i}] ^ {right_col}[{i}])" for i in range(_SKETCH_WORDS)
    )
    return expr(
        f"({' + '.join(bit_counts)} > {compute_max_hamming_distance(cosine)}) IS TRUE"
    )


def compute_max_hamming_distance(cosine: float) -> int:
    """Return the Hamming distance bound for sketches of vectors with at least this cosine.

    Such a pair exceeds the bound with probability at most ``_FALSE_NEGATIVE_RATE``.
    """
    flip_prob = math.acos(cosine) / math.pi
    pmf = (
        math.comb(_SKETCH_BITS, n)
        * flip_prob**n
        * (1 - flip_prob) ** (_SKETCH_BITS - n)
        for n in range(_SKETCH_BITS + 1)
    )
    return sum(cdf < 1 - _FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))


def _generate_hyperplanes(dimensions: int) -> np.ndarray:
    return np.random.default_rng(_SKETCH_BITS).standard_normal(
        (dimensions, _SKETCH_BITS)
    )
