"""Group dense regions of similar vectors into clusters to avoid enumerating all vector pairs.

Each vector is assigned to its densest home cell (``crowd``), then bucketed into a ``ring`` by its
angle to that cell's centroid. Each ring is a cluster (``pack``), and a vector outside all dense
cells is a singleton cluster. Clusters are disjoint, so counting links over distinct cluster pairs
counts each link once.

Each cluster has a centroid and an angular radius. For most cluster pairs, the triangle inequality
on angles shows that all or none of their members are linked. Only the undecided pairs are compared
exactly, tile by tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    explode,
    expr,
    floor,
    posexplode,
    sort_array,
    struct,
)

from estatebook.llm.embeddings.vectors import (
    normalize_rows,
    rescale_rows,
    to_lists,
    to_matrix,
)
from estatebook.operators.joins import lookup
from estatebook.sources.scratch import (
    has_matching_row,
    materialize,
    release,
    replace_materialized,
)

# A home cell with more vectors than this is considered dense.
DENSE_CELL_THRESHOLD = 8

_RINGS_PER_THRESHOLD = 8
_TILE_VECTORS = 512
# Angles this close to the threshold could be on either side of it after rounding.
_TOLERANCE = 1e-6
_SINGLETON_EXPRS = "vec_id AS pack", "1L AS size", "0D AS radius"
_LINK_RESULT_SCHEMA = "vec_id long, n_links long, reaches long"


class DenseClusters:
    """Clusters over a materialized ``(vec_id, embedding, homes)`` index.

    Two vectors are linked if their cosine similarity is at least ``cosine``.

    Attributes:
        members: ``(vec_id, pack)`` for vectors in dense cells. A cluster's id is its smallest
            ``vec_id``.
        tables: Materialized intermediate DataFrames, to be released after `findings` returns.
    """

    def __init__(self, index: DataFrame, dimensions: int, cosine: float):
        self._dimensions = dimensions
        self._cosine = cosine
        self._limit = math.acos(cosine)
        self._vectors = vectors = index.select("vec_id", "embedding")
        assignments = _assign_dense_cells(index)
        self.tables = [assignments]
        if assignments.isEmpty():
            self._packed = vectors.selectExpr("*", *_SINGLETON_EXPRS).limit(0)
            self._rings = vectors.selectExpr(
                *_SINGLETON_EXPRS, "embedding AS centre"
            ).limit(0)
        else:
            self._packed, self._rings = self._in_rings(
                materialize(vectors.join(assignments, "vec_id"))
            )
        self.members = self._packed.select("vec_id", "pack")

    def findings(self, pairs: DataFrame) -> DataFrame:
        """Aggregate the links within each cluster and between distinct ``(pack, other)`` pairs.

        Summing ``n_links`` by ``vec_id`` gives each vector's total link count. The edges
        ``(vec_id, reaches)`` form the same connected components as the links, with only one edge
        per vector and tile.
        """
        pairs = self._store(
            pairs.union(self._rings.filter("size > 1").select("pack", "pack"))
        )
        # Find paired singletons by id first, so that only their embeddings are fetched.
        singleton_ids = self._store(
            _get_paired_cluster_ids(pairs)
            .join(self._rings, "pack", "left_anti")
            .toDF("vec_id")
        )
        singletons = self._store(
            self._vectors.join(singleton_ids, "vec_id", "left_semi")
        )
        vectors = singletons.selectExpr("*", *_SINGLETON_EXPRS).union(self._packed)
        clusters = singletons.selectExpr(
            *_SINGLETON_EXPRS, "embedding AS centre"
        ).union(self._rings)

        classified_pairs = self._judged(pairs, clusters)
        links = _expand_fully_linked_pairs(
            classified_pairs.filter("is_certain"), vectors
        )
        if has_matching_row(classified_pairs, "NOT is_certain"):
            links = links.union(
                self._compared(classified_pairs.filter("NOT is_certain"), vectors)
            )
        return materialize(links)

    def _in_rings(self, dense_vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Bucket vectors into rings, returning the vectors with cluster stats and the clusters."""
        centroids = self._store(self._centres(dense_vectors))
        angle = self._angle("embedding", "centre").alias("angle")
        ring = floor(col("angle") * _RINGS_PER_THRESHOLD / max(self._limit, _TOLERANCE))
        bucketed = lookup(dense_vectors, centroids, "crowd").select(
            *dense_vectors.columns, angle
        )
        bucketed = self._store(bucketed.withColumn("ring", ring))
        release(dense_vectors)
        agg_exprs = "min(vec_id) AS pack", "count(*) AS size", "max(angle) AS radius"
        rings = self._store(
            bucketed.groupBy("crowd", "ring").agg(*map(expr, agg_exprs))
        )
        clustered = lookup(bucketed, rings, ["crowd", "ring"]).drop(
            "crowd", "ring", "angle"
        )
        return clustered, lookup(rings, centroids, "crowd").drop("crowd", "ring")

    def _store(self, rows: DataFrame) -> DataFrame:
        self.tables.append(materialize(rows))
        return self.tables[-1]

    def _centres(self, dense_vectors: DataFrame) -> DataFrame:
        width = self._dimensions

        @arrow_udf("array<double>")
        def normalize(vectors: pa.Array) -> pa.Array:
            return to_lists(normalize_rows(to_matrix(vectors, width)))

        elements = dense_vectors.select("crowd", posexplode(normalize("embedding")))
        means = elements.groupBy("crowd", "pos").agg(
            avg("col").cast("float").alias("mean")
        )
        centroid = sort_array(collect_list(struct("pos", "mean")))["mean"]
        return means.groupBy("crowd").agg(centroid.alias("centre"))

    def _angle(self, one: str, other: str) -> Column:
        width = self._dimensions

        @arrow_udf("double")
        def compute_angle(left: pa.Array, right: pa.Array) -> pa.Array:
            unit_vectors = (
                normalize_rows(to_matrix(vectors, width)) for vectors in (left, right)
            )
            return pa.array(np.arccos(np.einsum("ij,ij->i", *unit_vectors).clip(-1, 1)))

        # Mark the UDF nondeterministic so the optimizer does not duplicate it in later filters.
        return compute_angle.asNondeterministic()(one, other)

    def _judged(self, pairs: DataFrame, clusters: DataFrame) -> DataFrame:
        """Materialize the pairs that may have links, flagging those known to be fully linked."""
        other_clusters = clusters.toDF(
            "other", "other_size", "other_radius", "other_centre"
        )
        joined = lookup(
            lookup(pairs, clusters, "pack", "inner"), other_clusters, "other", "inner"
        )
        excess_angle = self._angle("centre", "other_centre") - self._limit
        return self._store(
            joined.withColumns(
                {
                    "beyond": excess_angle,
                    "play": expr("radius + other_radius") + _TOLERANCE,
                }
            )
            .filter("beyond <= play")
            .selectExpr(
                "pack", "size", "other", "other_size", "beyond <= -play AS is_certain"
            )
        )

    def _compared(self, pairs: DataFrame, vectors: DataFrame) -> DataFrame:
        def last_tile_expr(size_col: str) -> str:
            return f"({size_col} - 1) DIV {_TILE_VECTORS}"

        tiles = self._store(
            lookup(vectors, _get_paired_cluster_ids(pairs), "pack", "left_semi")
            .groupBy(
                "pack",
                expr(f"pmod(xxhash64(vec_id), {last_tile_expr('size')} + 1) AS tile"),
            )
            .agg(collect_list(struct("vec_id", "embedding")).alias("rows"))
        )
        tile_pairs = (
            pairs.withColumn(
                "tile", expr(f"explode(sequence(0, {last_tile_expr('size')}))")
            )
            .transform(lookup, tiles, ["pack", "tile"], "inner")
            .withColumn(
                "other_tile",
                expr(f"explode(sequence(0, {last_tile_expr('other_size')}))"),
            )
            .filter("pack != other OR tile <= other_tile")
        )
        other_tiles = tiles.toDF("other", "other_tile", "other_rows")
        joined = lookup(tile_pairs, other_tiles, ["other", "other_tile"], "inner")
        compare = partial(_compare_tiles, self._dimensions, self._cosine)
        return joined.select("rows", "other_rows").mapInArrow(
            compare, _LINK_RESULT_SCHEMA
        )


def _expand_fully_linked_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Expand fully linked cluster pairs into per-vector link counts and edges.

    Each vector links to every member of the paired cluster, excluding itself in a self-pair.
    """
    link_counts = pairs.selectExpr(
        "pack", "other", "other_size - int(pack = other) AS gain"
    ).union(pairs.filter("pack != other").select("other", "pack", "size"))
    totals = link_counts.groupBy("pack").agg(F.sum("gain").alias("n_links"))
    members = lookup(vectors, totals, "pack", "inner")
    cluster_edges = pairs.selectExpr("other", "0L", "pack")
    return members.selectExpr("vec_id", "n_links", "pack AS reaches").union(
        cluster_edges
    )


def _get_paired_cluster_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("pack", "other")).alias("pack")).distinct()


def _assign_dense_cells(index: DataFrame) -> DataFrame:
    """Return ``(vec_id, crowd)``: the densest home cell of each vector in any dense cell."""
    home_cells = index.select("vec_id", explode("homes").alias("crowd"))
    dense_cells = materialize(
        home_cells.groupBy("crowd").count().filter(col("count") > DENSE_CELL_THRESHOLD)
    )
    densest = F.max(struct("count", "crowd"))["crowd"].alias("crowd")
    assignments = (
        lookup(home_cells, dense_cells, "crowd", "inner").groupBy("vec_id").agg(densest)
    )
    return replace_materialized(dense_cells, assignments)


def _compare_tiles(
    width: int, cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        results = []
        for (ids, vectors), (other_ids, other_vectors) in zip(
            *(_iter_tiles(side, width) for side in batch)
        ):
            squared_norm_products = np.outer(
                *(
                    np.einsum("ij,ij->i", side, side)
                    for side in (vectors, other_vectors)
                )
            )
            adjacency = (
                vectors @ other_vectors.T >= cosine * np.sqrt(squared_norm_products)
            ) & (ids[:, None] != other_ids)
            min_ids, other_min_ids = _find_min_connected_ids(adjacency, ids, other_ids)
            # A tile compared with itself has each link on both sides, so count only one side.
            other_counts = adjacency.sum(axis=0) * (ids[0] not in other_ids)
            results += [
                (ids, adjacency.sum(axis=1), min_ids),
                (other_ids, other_counts, other_min_ids),
            ]
        ids, counts, min_ids = map(np.concatenate, zip(*results))
        links = pa.record_batch({"vec_id": ids, "n_links": counts, "reaches": min_ids})
        yield links.filter((counts > 0) | (min_ids != ids))


def _iter_tiles(
    column: pa.ListArray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors = column.flatten().flatten()
    offsets = column.value_lengths().to_numpy().cumsum()[:-1]
    return zip(
        np.split(ids.to_numpy(), offsets),
        np.split(rescale_rows(to_matrix(vectors, width)), offsets),
    )


def _find_min_connected_ids(
    adjacency: np.ndarray, *id_arrays: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest connected id for each row and each column of an adjacency matrix."""
    row_ids, col_ids = id_arrays
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], col_ids).min(axis=0)
        )
        new_row_ids = np.minimum(
            row_ids, np.where(adjacency, col_ids, row_ids[:, None]).min(axis=1)
        )
        if (new_row_ids == row_ids).all():
            return row_ids, col_ids
        row_ids = new_row_ids
