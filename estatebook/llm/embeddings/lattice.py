"""Multi-probe locality-sensitive hashing (LSH) on the E8 lattice (Jégou et al., 2008).

Each hash table randomly projects a unit vector onto a few 8-dimensional blocks and decodes each
block to its nearest lattice point. Together these points identify the vector's *home* cell. A near
neighbour in a different cell most likely lies across one of the closest facets, so those adjacent
cells are *probed* too. E8 is the densest lattice in eight dimensions: its Voronoi cells are nearly
spherical and split fewer close pairs than the cubic cells of scalar quantization.
"""

import math
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

from estatebook.llm.words import splitmix64

# Adjacent cells probed per table. Beyond this, adding a table gains more recall per row.
NUM_PROBES = 4

# Cells are sized so that a vector collides with about this many dissimilar vectors.
_FALSE_POSITIVES_PER_CELL = 0.05
# Per-axis variance of a point distributed uniformly within a cell.
_CELL_VARIANCE = 929 / 12960
# Extra key bits beyond those needed to number all home cells. A collision only adds a candidate.
_SPARE_KEY_BITS = 11
_MAX_KEY_BITS = 62
_MAX_BLOCKS = 6
_MAX_TABLES = 128
_NUM_TRIALS = 8192
_FACETS_PER_STEP = 1 << 19


def _build_minimal_vectors() -> np.ndarray:
    """Return the 240 minimal vectors of E8, whose cells share a facet with the origin's cell."""
    axes = np.eye(8)
    signs = list(product((-1, 1), repeat=2))
    integer_points = [a * u + b * v for u, v in combinations(axes, 2) for a, b in signs]
    half_integer_points = [
        point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0
    ]
    return np.array(integer_points + half_integer_points)


NEIGHBOURS = _build_minimal_vectors()


class LatticeHash(NamedTuple):
    """LSH parameters: random projections, offsets by (table, block, axis), and a key bitmask."""

    projections: np.ndarray
    offsets: np.ndarray
    key_mask: int

    @classmethod
    def plan(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> "LatticeHash":
        """Choose LSH parameters for ``num_vectors`` unit vectors distributed like ``sample``.

        The sample only determines the cell size, and therefore the cost. The number of tables is
        set so that a pair exactly at the ``cosine`` threshold collides with probability ``recall``.
        """
        rng = np.random.default_rng(seed)
        similarities = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        median_distance = _cosine_to_distance(
            np.median(np.append(similarities[similarities < cosine], 0))
        )

        def evaluate_layout(num_blocks: int) -> tuple[int, int, int, float]:
            # The collision probability of distant points is the Gaussian density of their offset.
            false_positive_rate = (_FALSE_POSITIVES_PER_CELL / max(num_vectors, 1)) ** (
                1 / num_blocks
            )
            scale = (
                math.sqrt(false_positive_rate**-0.25 / math.tau - 2 * _CELL_VARIANCE)
                / median_distance
            )
            min_rate = 1 - (1 - recall) ** (1 / _MAX_TABLES)
            while (
                rate := _estimate_collision_probability(
                    rng, scale * _cosine_to_distance(cosine), num_blocks
                )
            ) < min_rate:
                scale *= 0.8
            num_tables = math.ceil(math.log(1 - recall, 1 - rate))
            return (
                num_tables * (num_blocks + 1 + NUM_PROBES),
                num_tables,
                num_blocks,
                scale,
            )

        _, num_tables, num_blocks, scale = min(
            map(evaluate_layout, range(1, _MAX_BLOCKS + 1))
        )
        projections = scale * rng.standard_normal(
            (sample.shape[1], num_tables * num_blocks * 8)
        )
        key_bits = min(
            (num_vectors * num_tables).bit_length() + _SPARE_KEY_BITS, _MAX_KEY_BITS
        )
        return cls(
            projections,
            rng.uniform(0, 2, (num_tables, num_blocks, 8)),
            (1 << key_bits) - 1,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return cell keys per vector and table: the home cell, then the `NUM_PROBES` nearest."""
        num_tables, num_blocks, _ = self.offsets.shape
        batch_size = max(
            1, _FACETS_PER_STEP // (num_tables * num_blocks * len(NEIGHBOURS))
        )
        keys = np.empty((len(unit_vectors), num_tables, 1 + NUM_PROBES), np.int64)
        for start in range(0, len(unit_vectors), batch_size):
            points = (
                unit_vectors[start : start + batch_size] @ self.projections
                + self.offsets.ravel()
            )
            batch_keys = find_nearest_cells(
                points.reshape(-1, num_blocks, 8), NUM_PROBES
            )
            keys[start : start + batch_size] = batch_keys.reshape(
                -1, num_tables, 1 + NUM_PROBES
            )
        return (keys + np.arange(num_tables)[:, None]) & self.key_mask


def decode(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row (Conway and Sloane, 1982).

    E8 is the union of the integer points with an even sum and the same points shifted by 1/2.
    """
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    half_is_nearer = (
        np.einsum(
            "ij,ij->i", half_integer - integer, 2 * points - integer - half_integer
        )
        > 0
    )
    return np.where(half_is_nearer[:, None], half_integer, integer)


def find_nearest_cells(points: np.ndarray, num_probes: int) -> np.ndarray:
    """Return the keys of each point's home cell and of the cells across its nearest facets.

    ``points`` is indexed by (point, block, axis). A key is a random linear combination of the
    lattice coordinates, so computing an adjacent cell's key takes a single addition.
    """
    num_points, num_blocks, _ = points.shape
    weights = (
        splitmix64(np.arange(num_blocks * 8)).view(np.int64).reshape(num_blocks, 8)
    )
    key_deltas = (weights @ (2 * NEIGHBOURS.T).astype(np.int64)).ravel()

    decoded = decode(points.reshape(-1, 8))
    home_keys = (2 * decoded).astype(np.int64).reshape(num_points, -1) @ weights.ravel()
    residuals = (points.reshape(-1, 8) - decoded).astype(np.float32)
    facet_scores = (residuals @ NEIGHBOURS.T.astype(np.float32)).reshape(num_points, -1)
    keys = [home_keys]
    for _ in range(num_probes):
        nearest_facets = facet_scores.argmax(axis=1)
        facet_scores[np.arange(num_points), nearest_facets] = -np.inf
        keys.append(home_keys + key_deltas[nearest_facets])
    return np.column_stack(keys)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the entry with the largest error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero((rounded @ np.ones(8)).astype(np.int64) & 1)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_idx = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_idx] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_idx]
    )
    return rounded


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def _estimate_collision_probability(
    rng: np.random.Generator, stddev: float, num_blocks: int
) -> float:
    """Estimate a pair's collision probability in one hash table by Monte Carlo simulation.

    For any pair of vectors, one projection is uniform within a cell and the other is offset from
    it by Gaussian noise with standard deviation ``stddev``.
    """
    points = rng.uniform(0, 2, (_NUM_TRIALS, num_blocks, 8))
    keys_a, keys_b = (
        find_nearest_cells(p, NUM_PROBES) for p in (points, rng.normal(points, stddev))
    )
    return ((keys_a == keys_b[:, :1]) | (keys_b == keys_a[:, :1])).any(axis=1).sum() / (
        _NUM_TRIALS + 1
    )
