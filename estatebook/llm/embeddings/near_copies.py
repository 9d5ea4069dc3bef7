"""Detect near-duplicate embeddings by generating candidates with lattice LSH and verifying them."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, struct, xxhash64

from estatebook.llm.embeddings.lattice import NUM_PROBES, LatticeHash
from estatebook.llm.embeddings.packs import DenseClusters
from estatebook.llm.embeddings.sketches import are_dissimilar, sketch
from estatebook.llm.embeddings.vectors import (
    normalize_rows,
    deduplicate_by_id,
    to_lists,
    to_matrix,
    select_valid_embeddings,
)
from estatebook.operators.graph import components
from estatebook.operators.joins import lookup
from estatebook.sources.scratch import materialize, release

_HASH_COLUMNS = ("homes", "steps", "sketch")
_RESULT_COLUMNS = ("n_links", "component_id", "kept")


def cluster_near_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``cosine``, and add:

    ``n_links``       the number of other vectors directly linked to this one
    ``component_id``  the smallest ``vec_id`` in the vector's connected component
    ``kept``          whether this vector has that smallest ID

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability ``recall``, less the one in a million dropped by `sketches`; more similar pairs are
    almost always found. The cell size is fitted on ``sample_size`` vectors, but all vectors are
    indexed and no cell or candidate list is truncated.

    Vectors that are invalid, all zeros or missing an ID get no links and are kept. Rows with the
    same ID are deduplicated to their lowest vector, and all receive its result. Other columns are
    preserved, and empty input gives empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must be in (0, 1], and the recall in (0, 1).")
    vec_id = col("vec_id").cast("long")
    valid_df, dimensions = select_valid_embeddings(embeddings, vec_id)
    valid_df = valid_df.filter("array_min(embedding) < 0 OR array_max(embedding) > 0")
    sample_table = (
        valid_df.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_size).toArrow()
    )
    sample = normalize_rows(to_matrix(sample_table["embedding"], dimensions))
    lsh = LatticeHash.plan(sample, valid_df.count(), cosine, recall, seed)

    index = materialize(hash_vectors(deduplicate_by_id(valid_df), lsh))
    clusters = DenseClusters(index, dimensions, cosine)
    matches = clusters.findings(
        _meeting_packs(index, clusters.members, lsh.key_mask, cosine)
    )
    release(index, *clusters.tables)

    link_counts = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component_ids = components(
        matches.selectExpr("vec_id AS source", "reaches AS target")
    )
    df = embeddings.drop(*_RESULT_COLUMNS).select(
        vec_id.alias("vec_id"), struct("*").alias("row")
    )
    df = lookup(
        lookup(df, link_counts, "vec_id"),
        component_ids.toDF("vec_id", "smallest"),
        "vec_id",
    )
    return df.selectExpr(
        "row.*",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
        "smallest IS NULL AS kept",
    )


def hash_vectors(valid_df: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Add the ``homes``, ``steps`` and ``sketch`` columns to ``(vec_id, embedding)`` rows.

    ``homes`` holds the home cell keys, and ``steps`` the deltas from those to the probed cell keys.
    There are only as many distinct deltas as a cell has facets, so they compress better than keys.
    """
    null_keys = lit(None).cast("array<long>")
    schema = valid_df.withColumns(dict.fromkeys(_HASH_COLUMNS, null_keys)).schema
    lsh_broadcast = valid_df.sparkSession.sparkContext.broadcast(tuple(lsh))
    return valid_df.mapInArrow(partial(_hash_batches, lsh_broadcast), schema)


def _meeting_packs(
    index: DataFrame, members: DataFrame, key_mask: int, cosine: float
) -> DataFrame:
    """Return distinct candidate pairs of clusters where one probes a home cell of the other.

    Pairs of singletons are dropped if their sketches rule out reaching the ``cosine`` threshold.
    """
    clustered = index.join(members, "vec_id", "left")
    singletons = clustered.filter("pack IS NULL")

    def build_postings(array_col: str, cell_expr: str, id_col: str) -> DataFrame:
        exploded = clustered.select("*", posexplode(array_col)).withColumn(
            "cell", expr(cell_expr)
        )
        cluster_postings = (
            exploded.filter("pack IS NOT NULL").select("cell", "pack").distinct()
        )
        return (
            exploded.filter("pack IS NULL")
            .select("cell", "vec_id")
            .union(cluster_postings)
            .toDF("cell", id_col)
        )

    probes = build_postings(
        "steps", f"(homes[int(pos DIV {1 + NUM_PROBES})] + col) & {key_mask}", "pack"
    )
    collisions = lookup(
        probes, build_postings("homes", "col", "other"), "cell", "inner"
    )
    pair_exprs = "least(pack, other) AS pack", "greatest(pack, other) AS other"
    pairs = collisions.filter("pack != other").selectExpr(*pair_exprs).distinct()
    for side in ("pack", "other"):
        pairs = lookup(
            pairs,
            singletons.select("vec_id", "sketch").toDF(side, f"{side}_sketch"),
            side,
        )
    return pairs.filter(~are_dissimilar("pack_sketch", "other_sketch", cosine))[
        "pack", "other"
    ]


def _hash_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lsh = LatticeHash(*shared.value)
    for batch in filter(len, batches):
        unit_vectors = normalize_rows(
            to_matrix(batch["embedding"], len(lsh.projections))
        )
        cell_keys = lsh.cells(unit_vectors)
        home_keys = cell_keys[:, :, :1]
        for name, values in zip(
            _HASH_COLUMNS,
            (home_keys, (cell_keys - home_keys) & lsh.key_mask, sketch(unit_vectors)),
        ):
            batch = batch.append_column(
                name, to_lists(values.reshape(len(unit_vectors), -1))
            )
        yield batch
