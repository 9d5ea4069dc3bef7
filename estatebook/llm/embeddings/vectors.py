"""Embedding validation and conversion between Arrow and NumPy."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    col,
    desc,
    expr,
    floor,
    transform,
    when,
)

from estatebook.functions.evaluation import evaluate_once
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import first_per_key
from estatebook.sources.scratch import materialize

logger = logging.getLogger(__name__)


def infer_dimensions(embeddings: DataFrame) -> int:
    """Return the most common size of non-empty finite vectors: the larger on a tie, 1 if none."""
    finite_df = embeddings.filter(_is_finite(col("embedding")))
    size_counts = (
        finite_df.groupBy(array_size("embedding").alias("length"))
        .count()
        .filter("length > 0")
    )
    top_sizes = size_counts.orderBy(desc("count"), desc("length")).take(2)
    if len(top_sizes) > 1:
        logger.warning(
            "Vectors of other lengths than %d take no part.", top_sizes[0].length
        )
    return top_sizes[0].length if top_sizes else 1


def is_valid_embedding(dimensions: int) -> Column:
    """Return whether ``embedding`` has exactly ``dimensions`` elements, all finite; never null."""
    vector = col("embedding")
    return array_size(vector).eqNullSafe(dimensions) & _is_finite(vector)


def select_valid_embeddings(
    embeddings: DataFrame, *columns: Column | str
) -> tuple[DataFrame, int]:
    """Return ``columns`` and ``embedding`` for rows with a valid embedding, and its dimensions.

    If the embedding is an expression, it is evaluated once per row rather than once per check.
    """
    df = embeddings.select(*columns, evaluate_once(col("embedding")).alias("embedding"))
    dimensions = infer_dimensions(df)
    return df.filter(is_valid_embedding(dimensions)), dimensions


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop null ids and keep the first row per ``vec_id``, ordered by all columns.

    Duplicates are detected on ids alone, so no vectors are shuffled when ids are already unique.
    """
    df = df.dropna(subset="vec_id")
    duplicate_ids = materialize(
        df.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    )
    if duplicate_ids.isEmpty():
        return df
    deduplicated_df = first_per_key(
        lookup(df, duplicate_ids, "vec_id", "left_semi"), ["vec_id"], df.columns
    )
    return lookup(df, duplicate_ids, "vec_id", "left_anti").union(deduplicated_df)


def quantise_embedding(scale: int) -> Column:
    """Quantise ``embedding`` to ``floor(x * scale)``; null unless all elements are finite.

    Sums and products of integer vectors are exact, and therefore reproducible across machines.
    """
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return when(_is_finite(col("embedding")), quantised)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null, equal-length lists to matrix rows: int64 for integers, else float64."""
    values = pa.chunked_array(vectors).combine_chunks().flatten()
    dtype = np.int64 if pa.types.is_integer(values.type) else np.float64
    return (
        values.to_numpy(zero_copy_only=False)
        .astype(dtype, copy=False)
        .reshape(-1, width)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to a magnitude near 1, which is exact and safe to square."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    scaled = rescale_rows(matrix)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def _is_finite(vector: Column) -> Column:
    # Unlike a per-element lambda, arrays_overlap supports codegen. A null element makes it null.
    non_finite = expr("array(double('nan'), double('inf'), double('-inf'))")
    return arrays_overlap(vector.cast("array<double>"), non_finite).eqNullSafe(False)
