"""Top-k inner-product search of a query block against a row block, within a single task.

Implements the coordinate pruning of LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Rows are bucketed
by norm in descending order. A query's score threshold determines the minimum cosine for rows in a
bucket, and the bucket is skipped if that exceeds 1. The minimum cosine restricts each coordinate
of a normalized row to a feasible range. The ranges for the query's largest, or *focus*, coordinates
are looked up in the bucket's sorted lists and intersected, and only the matching rows are verified.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from estatebook.llm.embeddings.vectors import normalize_rows
from estatebook.llm.words import places

FOCUS_COORDINATES = 4

# Target lower bound on the ratio of a bucket's smallest norm to its largest.
_LENGTH_RATIO = 0.9
# Start with small buckets to establish score thresholds before many rows are scanned.
_FIRST_BUCKET, _LARGEST_BUCKET = 16, 1024
_PAIRS_PER_STEP = 1 << 18
_ENTRIES_PER_STEP = 1 << 18
# At or above this candidate density, a matrix product is faster than scoring individual pairs.
_DENSITY_THRESHOLD = 1 / 32
# Relative tolerance applied to every bound, so that rounding never prunes a true result.
_TOLERANCE = 1e-7


class Block(NamedTuple):
    """Vectors with their ids and numeric labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, rows: np.ndarray) -> "Block":
        """Return a block containing only the selected rows."""
        return Block(*(column[rows] for column in self))


class NormBucket:
    """Rows of similar norm, with a sorted list for each coordinate of their unit vectors."""

    def __init__(self, rows: Block):
        self.rows = rows
        norms = np.linalg.norm(rows.vectors, axis=1)
        self.shortest = norms.min()
        self.longest = norms.max()
        coordinates = np.ascontiguousarray(normalize_rows(rows.vectors).T)
        order = coordinates.argsort(axis=1)
        self._places = np.empty(order.shape, np.uint16)
        np.put_along_axis(self._places, order, np.arange(len(norms)), axis=1)
        # Offset the lists into disjoint ranges so that a single binary search covers them all.
        self._lifts = 4.0 * np.arange(len(order))
        self._lists = (
            np.take_along_axis(coordinates, order, axis=1).T + self._lifts
        ).T.ravel()

    def needed_cosines(self, scores: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return the minimum cosine a row in this bucket needs to reach each query's score."""
        norm_products = query_norms * np.where(scores > 0, self.longest, self.shortest)
        fallback = np.where(scores > 0, np.inf, -np.inf)
        return (
            np.divide(scores, norm_products, out=fallback, where=norm_products > 0)
            - _TOLERANCE
        )

    def candidates(
        self, focus: np.ndarray, values: np.ndarray, cosines: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-row mask of rows in the feasible range of every focus coordinate."""
        size = len(self.rows.ids)
        starts, ends = (
            (
                self._lists.searchsorted(bound + self._lifts[focus]) - focus * size
            ).astype(np.uint16)
            for bound in compute_feasible_range(values, cosines[:, None])
        )
        mask = np.ones((len(focus), size), bool)
        for coordinate, start, end in zip(focus.T, starts.T, ends.T):
            # Positions before the start wrap around as uint16, so one comparison checks both bounds.
            mask &= self._places[coordinate] - start[:, None] < (end - start)[:, None]
        return mask


def compute_feasible_range(
    values: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return coordinate bounds for unit vectors with at least the given cosine to a query.

    ``values`` are the normalized query's coordinates. The two vectors' angles to a coordinate axis
    differ by at most the angle between the vectors.
    """
    axis_angle = np.arccos(values.clip(-1, 1))
    max_separation = np.arccos(cosines.clip(-1, 1))
    max_angle = np.minimum(axis_angle + max_separation, np.pi)
    min_angle = np.maximum(axis_angle - max_separation, 0)
    return np.cos(max_angle) - _TOLERANCE, np.cos(min_angle) + _TOLERANCE


def bucket_by_norm(rows: Block) -> Iterator[NormBucket]:
    """Yield all rows in buckets, in descending order of norm."""
    norms = np.linalg.norm(rows.vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        num_similar = (
            negated_norms.searchsorted(negated_norms[start] * _LENGTH_RATIO, "right")
            - start
        )
        size = max(_FIRST_BUCKET, min(num_similar, start, _LARGEST_BUCKET))
        yield NormBucket(rows.take(order[start : start + size]))
        start += size


class BandSearch:
    """Find the top ``limit`` rows for each query and score band.

    ``lows`` and ``highs`` are inclusive score bounds, indexed by query and band. A row is eligible
    if its label matches the query's when ``same_label`` is true, or differs when it is false. The
    row with the query's id is always excluded. Rows are ranked by descending score, then by
    ascending id.

    Attributes:
        verified: The number of query-row pairs remaining after pruning.
    """

    def __init__(
        self,
        queries: Block,
        lows: np.ndarray,
        highs: np.ndarray,
        limit: int,
        same_label: bool,
    ):
        self._queries, self._highs = queries, highs
        self._limit, self._same_label = limit, same_label
        self._lengths = np.linalg.norm(queries.vectors, axis=1)
        unit_vectors = normalize_rows(queries.vectors)
        self._focus = np.argsort(-np.abs(unit_vectors), axis=1)[:, :FOCUS_COORDINATES]
        self._focus_values = np.take_along_axis(unit_vectors, self._focus, axis=1)
        self._to_beat = lows.copy()
        self._scores = np.zeros((lows.size, limit), queries.vectors.dtype)
        self._ids = np.zeros((lows.size, limit), np.int64)
        self._filled = np.zeros((lows.size, limit), bool)
        self.verified = 0

    def scan(self, rows: Block) -> None:
        """Search a block of rows and update the top-k results."""
        for bucket in bucket_by_norm(self._without_surplus_copies(rows)):
            thresholds = np.where(
                self._to_beat <= self._highs, self._to_beat, np.inf
            ).min(axis=1)
            cosines = bucket.needed_cosines(thresholds, self._lengths)
            active_queries = np.flatnonzero(cosines <= 1)
            batch_size = _PAIRS_PER_STEP // len(bucket.rows.ids)
            for start in range(0, len(active_queries), batch_size):
                batch = active_queries[start : start + batch_size]
                focus = self._focus[batch], self._focus_values[batch]
                self._verify(
                    batch,
                    bucket,
                    bucket.candidates(*focus, cosines[batch]),
                    thresholds[batch],
                )

    def results(self) -> dict[str, np.ndarray]:
        """Return the current results as columns ``query_id``, ``band``, ``vec_id``, ``score``."""
        query_idx, band = np.divmod(np.nonzero(self._filled)[0], self._highs.shape[1])
        matches = {
            "vec_id": self._ids[self._filled],
            "score": self._scores[self._filled],
        }
        return {
            "query_id": self._queries.ids[query_idx],
            "band": band.astype(np.int32),
            **matches,
        }

    def _without_surplus_copies(self, rows: Block) -> Block:
        """Keep at most ``limit + 1`` duplicates of each label and vector, lowest ids first.

        Only the lowest ids can rank in the top k. One extra is kept as one may be the query itself.
        """
        rows = rows.take(rows.ids.argsort())
        dedup_keys = pd.DataFrame(
            {"label": rows.labels, "vector": list(map(bytes, rows.vectors))}
        )
        duplicate_rank = (
            dedup_keys.groupby(["label", "vector"], sort=False).cumcount().to_numpy()
        )
        return rows.take(duplicate_rank <= self._limit)

    def _verify(
        self,
        batch: np.ndarray,
        bucket: NormBucket,
        mask: np.ndarray,
        thresholds: np.ndarray,
    ) -> None:
        """Compute exact scores for eligible candidates and merge them into the results."""
        queries, rows = self._queries, bucket.rows
        self.verified += (num_candidates := np.count_nonzero(mask))
        if num_candidates >= _DENSITY_THRESHOLD * mask.size:
            query_idx, row_idx = self._close_to_a_band(batch, bucket, mask, thresholds)
        else:
            query_idx, row_idx = np.nonzero(mask)
        query_idx = batch[query_idx]
        is_eligible = (
            queries.labels[query_idx] == rows.labels[row_idx]
        ) == self._same_label
        is_eligible &= queries.ids[query_idx] != rows.ids[row_idx]
        query_idx = query_idx[is_eligible]
        row_idx = row_idx[is_eligible]
        step = max(1, _ENTRIES_PER_STEP // rows.vectors.shape[1])
        for start in range(0, len(query_idx), step):
            left = query_idx[start : start + step]
            right = row_idx[start : start + step]
            scores = (queries.vectors[left] * rows.vectors[right]).sum(axis=1)
            self._admit(left, rows.ids[right], scores)

    def _close_to_a_band(
        self,
        batch: np.ndarray,
        bucket: NormBucket,
        mask: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that score within a band's current bounds, up to rounding error."""
        approx_scores = self._queries.vectors[batch].astype(
            float
        ) @ bucket.rows.vectors.T.astype(float)
        error = _TOLERANCE * bucket.longest * self._lengths[batch, None]
        above_threshold = np.flatnonzero(
            mask & (approx_scores >= thresholds[:, None] - error)
        )
        batch_idx, row_idx = np.divmod(above_threshold, mask.shape[1])
        approx_scores = approx_scores[batch_idx, row_idx, None]
        error = error[batch_idx]
        query_idx = batch[batch_idx]
        near_band = (approx_scores + error >= self._to_beat[query_idx]) & (
            approx_scores - error <= self._highs[query_idx]
        )
        return batch_idx[near_band.any(axis=1)], row_idx[near_band.any(axis=1)]

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored rows into the top-k results of every band they fall into."""
        in_band = (scores[:, None] >= self._to_beat[query_idx]) & (
            scores[:, None] <= self._highs[query_idx]
        )
        pair_idx, band = np.nonzero(in_band)
        groups = query_idx[pair_idx] * in_band.shape[1] + band
        updated_groups = np.unique(groups)
        group_idx, rank = np.nonzero(self._filled[updated_groups])
        existing_slots = updated_groups[group_idx], rank

        groups = np.concatenate([groups, existing_slots[0]])
        scores = np.concatenate([scores[pair_idx], self._scores[existing_slots]])
        ids = np.concatenate([ids[pair_idx], self._ids[existing_slots]])
        rank = places(np.unique(groups, return_counts=True)[1])
        top_k = np.lexsort((ids, -scores, groups))[rank < self._limit]
        slots = groups[top_k], rank[rank < self._limit]
        self._scores[slots], self._ids[slots], self._filled[slots] = (
            scores[top_k],
            ids[top_k],
            True,
        )
        full_groups = updated_groups[self._filled[updated_groups, -1]]
        self._to_beat.flat[full_groups] = self._scores[full_groups, -1]
