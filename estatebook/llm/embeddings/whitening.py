"""PCA whitening: project vectors onto their principal axes and scale each axis to unit variance.

Each task reduces its centred rows, block by block, to the R factor of a QR decomposition, and the
factors are merged by tree reduction. The final factor has the same singular values and right
singular vectors as the full centred table, but is only d x d for d-dimensional vectors.
`bidiagonal` decomposes it.
"""

import json
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    expr,
    get,
    lit,
    posexplode,
    spark_partition_id,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from estatebook.llm.embeddings.bidiagonal import compute_principal_axes
from estatebook.llm.embeddings.vectors import (
    is_valid_embedding,
    to_lists,
    to_matrix,
    select_valid_embeddings,
)
from estatebook.sources.scratch import materialize

# Maximum total size of the factors merged by one task, or by the driver at the root of the tree.
_MERGE_BYTES = 32 << 20
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"
# Sums are stored as strings because no numeric type holds both large integers and doubles exactly.
_MODEL_SCHEMA = (
    "dimension int, vectors long, sum string, variance double, axes array<double>"
)


class Whitening(NamedTuple):
    """A whitening model fitted on ``count`` vectors, using the population covariance.

    ``sums`` holds the per-dimension sums, exact for integer vectors. ``variances`` holds all
    covariance eigenvalues, descending. ``axes`` has one unit eigenvector column per component.
    """

    count: int
    sums: list[int] | list[float]
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances[: self.axes.shape[1]] / self.variances.sum()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per ``dimension``; row i also holds the i-th variance."""
        columns = map(repr, self.sums), self.variances.tolist(), self.axes.tolist()
        rows = [
            (dimension, self.count, *values)
            for dimension, values in enumerate(zip(*columns))
        ]
        return spark.createDataFrame(rows, _MODEL_SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Whitening":
        """Restore the exact model serialized by `to_table`."""
        _, counts, sums, variances, axes = zip(*sorted(table.collect()))
        return cls(
            counts[0], list(map(json.loads, sums)), np.array(variances), np.array(axes)
        )


def fit_whitening(
    embeddings: DataFrame,
    num_components: int | None = None,
    merge_bytes: int = _MERGE_BYTES,
) -> Whitening:
    """Fit the top ``num_components`` principal axes (default: all) on every valid ``embedding``.

    Duplicate rows count once per occurrence. Zero-variance directions are dropped, so identical
    vectors or empty input yield no components. Axes with equal variance form an arbitrary
    orthonormal basis of their eigenspace. Only sums and R factors are shuffled.
    """
    return _fit(*select_valid_embeddings(embeddings), num_components, merge_bytes)


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: the centred vector's projection onto each axis, in standard deviations.

    It is null for invalid embeddings. Other columns are preserved, and no shuffle is required.
    """
    dimensions, num_components = model.axes.shape
    scaled_axes = model.axes / np.sqrt(model.variances[:num_components])
    broadcast_axes = embeddings.sparkSession.sparkContext.broadcast(scaled_axes)
    mean = _compute_mean(model.sums, model.count or 1)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        projected = (
            to_matrix(vectors.drop_null(), dimensions) - mean
        ) @ broadcast_axes.value
        return to_lists(projected).take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    valid_embedding = when(is_valid_embedding(dimensions), col("embedding"))
    return embeddings.withColumn("whitened", project(valid_embedding))


def identity_error(whitened_df: DataFrame, num_components: int) -> float:
    """Return the maximum absolute difference of the ``whitened`` covariance from the identity."""
    vectors = whitened_df.selectExpr("whitened AS embedding").dropna()
    if not num_components or not (count := vectors.count()):
        return 0.0
    factor = _compute_centred_factor(vectors, np.zeros(num_components), _MERGE_BYTES)
    return float(np.abs(factor.T @ factor / count - np.eye(num_components)).max())


def build_whitening_report(embeddings: DataFrame, num_components: int) -> DataFrame:
    """Whiten integer vectors and return one row per valid vector and ``component``.

    ``n``               the number of valid vectors
    ``deviation``       the vector's exact squared distance from the mean, times ``n`` squared;
                        null on 64-bit overflow, while ``wide_deviation`` holds up to 38 digits
    ``whitened``        the whitened coordinate on the component (numbered from 1)
    ``explained``       the component's explained variance ratio
    ``identity_error``  see `identity_error`; computed on the returned values
    """
    valid_df, dimensions = select_valid_embeddings(embeddings, "vec_id")
    model = _fit(valid_df.drop("vec_id"), dimensions, num_components, _MERGE_BYTES)
    deviation = _compute_squared_deviation(model).alias("wide_deviation")
    whitened_df = materialize(
        whiten(valid_df, model).select("vec_id", deviation, "whitened")
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select(
        "vec_id", "wide_deviation", posexplode("whitened")
    ).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("wide_deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(explained, "pos").alias("explained"),
        lit(identity_error(whitened_df, len(model.explained))).alias("identity_error"),
        "wide_deviation",
    )


def _fit(
    vectors: DataFrame, dimensions: int, num_components: int | None, merge_bytes: int
) -> Whitening:
    count, sums = _compute_count_and_sums(vectors)
    if not count:
        return Whitening(
            0, [0] * dimensions, np.zeros(dimensions), np.zeros((dimensions, 0))
        )
    factor = _compute_centred_factor(vectors, _compute_mean(sums, count), merge_bytes)
    singular_values, axes = compute_principal_axes(
        factor, dimensions if num_components is None else num_components
    )
    return Whitening(count, sums, singular_values**2 / count, axes)


def _compute_count_and_sums(vectors: DataFrame) -> tuple[int, list]:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    total = F.sum(col("col").cast(_WIDE_DECIMAL_TYPE if is_integral else "double"))
    per_dimension = vectors.select(posexplode("embedding")).groupBy("pos")
    rows = sorted(per_dimension.agg(F.count("*"), total).collect())
    return rows[0][1] if rows else 0, [
        int(row[2]) if is_integral else row[2] for row in rows
    ]


def _compute_mean(sums: list, count: int) -> np.ndarray:
    return np.array([total / count for total in sums])


def _compute_squared_deviation(model: Whitening) -> Column:
    """Compute the sum of ``(n * x - S) ** 2``, expanded around the floor of the mean.

    This keeps per-element arithmetic within 64 bits and leaves three wide decimal terms per row.
    """
    count = model.count or 1
    quotients, remainders = (
        list(part) for part in zip(*(divmod(total, count) for total in model.sums))
    )
    offsets = zip_with(
        "embedding", lit(quotients), lambda x, quotient: try_subtract(x, quotient)
    )

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: try_multiply(a.cast("long"), b))
        return aggregate(products, lit(0).cast("long"), lambda acc, x: try_add(acc, x))

    def to_decimal(value: int) -> Column:
        return lit(Decimal(value)).cast(_WIDE_DECIMAL_TYPE)

    quadratic_term = try_multiply(to_decimal(count**2), dot(offsets, offsets))
    cross_term = try_multiply(to_decimal(-2 * count), dot(offsets, lit(remainders)))
    return try_add(
        try_add(quadratic_term, cross_term), to_decimal(sum(r**2 for r in remainders))
    )


def _compute_centred_factor(
    vectors: DataFrame, mean: np.ndarray, merge_bytes: int
) -> np.ndarray:
    """Compute the R factor of the mean-centred vectors.

    A column of ones is prepended. Eliminating it removes any residual offset caused by rounding
    in ``mean``, which would otherwise be counted as variance.
    """
    width = len(mean) + 1
    fan_in = max(2, merge_bytes // (8 * width**2))
    factors = vectors.mapInArrow(partial(_qr_reduce_rows, mean), "factor array<double>")
    factors = materialize(factors.withColumn("node", spark_partition_id()))
    num_nodes = factors.select(F.max("node")).first()[0] + 1
    while num_nodes > fan_in:
        siblings = factors.withColumn(
            "parent", expr(f"int(node DIV {fan_in})")
        ).groupBy("parent")
        factors = siblings.applyInArrow(
            lambda group: _merge_r_factors(width, group), factors.schema
        )
        num_nodes = -(-num_nodes // fan_in)
    return _merged(factors.toArrow(), width)[1:, 1:]


def _qr_reduce_rows(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centred = (to_matrix(batch["embedding"], len(mean)) - mean for batch in batches)
    factor = _compute_r_factor(
        (np.insert(block, 0, 1.0, axis=1) for block in centred), len(mean) + 1
    )
    yield pa.record_batch({"factor": to_lists(factor.reshape(1, -1))})


def _merge_r_factors(width: int, factors: pa.Table) -> pa.Table:
    merged_factor = to_lists(_merged(factors, width).reshape(1, -1))
    return pa.table({"factor": merged_factor, "node": factors["parent"][:1]})


def _merged(factors: pa.Table, width: int) -> np.ndarray:
    """Merge R factors in node order so that floating-point rounding is deterministic."""
    return _compute_r_factor(
        [to_matrix(factors.sort_by("node")["factor"], width)], width
    )


def _compute_r_factor(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    factor = np.zeros((width, width))
    for block in blocks:
        factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
    return factor
