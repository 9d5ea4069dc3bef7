"""Test whitening against NumPy's decompositions and exact integer arithmetic."""

from fractions import Fraction

import numpy as np
import pytest

from estatebook import Output
from estatebook.llm import jobs
from estatebook.llm.embeddings import bidiagonal
from estatebook.llm.embeddings.vectors import quantise_embedding
from estatebook.llm.embeddings.whitening import (
    fit_whitening,
    whiten,
    build_whitening_report,
)
from tests.llm.support import make_embeddings, edge_case_embeddings, sample_corpus
from tests.support import executed_plan


def with_singular_values(values, rows=None):
    rng = np.random.default_rng(0)
    left = np.linalg.qr(rng.standard_normal((rows or len(values), len(values))))[0]
    return (
        left * values @ np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    )


MATRICES = {
    "random": (np.random.default_rng(0).standard_normal((48, 48)), 48),
    "all values equal": (with_singular_values(np.ones(32)), 32),
    "values a few ulps apart": (
        with_singular_values(1 + 1e-15 * np.arange(32) ** 2),
        32,
    ),
    "clusters and zeros": (
        with_singular_values(np.repeat([3, 2 + 1e-13, 2, 1e-3, 0], 6)),
        24,
    ),
    "zeros on the diagonal": (np.eye(9, k=1), 8),
    "rank one": (np.ones((7, 7)), 1),
    "huge": (1e200 * np.triu(np.ones((5, 5))), 5),
    "one number": (np.array([[-3.0]]), 1),
    "zero": (np.zeros((4, 4)), 0),
}


@pytest.mark.parametrize("name", MATRICES)
def test_principal_axes_decompose_the_matrix(name):
    matrix, rank = MATRICES[name]
    values, axes = bidiagonal.compute_principal_axes(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert values == pytest.approx(expected, rel=0, abs=1e-14 * expected[0])
    assert axes.T @ axes == pytest.approx(np.eye(rank), rel=0, abs=1e-14)
    whitened = matrix @ axes / values[:rank]
    assert whitened.T @ whitened == pytest.approx(np.eye(rank), rel=0, abs=1e-11)


def test_tiny_singular_values_have_high_relative_accuracy():
    diagonal = 10.0 ** -np.arange(0, 60, 5)
    superdiagonal = 10.0 ** -np.arange(2, 57, 5)

    def count_eigenvalues_below(bound):
        """Count the negative pivots of the shifted tridiagonal matrix in exact arithmetic."""
        q, e = (
            [Fraction(entry) ** 2 for entry in band]
            for band in (diagonal, superdiagonal)
        )
        pivots = [q[0] - Fraction(bound)]
        for row in range(len(e)):
            pivots.append(
                q[row + 1] + e[row] - Fraction(bound) - q[row] * e[row] / pivots[-1]
            )
        return sum(pivot < 0 for pivot in pivots)

    for i, square in enumerate(
        bidiagonal.compute_squared_singular_values(diagonal, superdiagonal)[::-1]
    ):
        assert [
            count_eigenvalues_below(square * (1 + sign * 1e-14)) for sign in (-1, 1)
        ] == [i, i + 1]


@pytest.mark.parametrize(
    "merge_bytes", [1 << 20, 1], ids=["one merge", "a tree of merges"]
)
def test_whitens_low_variance_directions_with_large_mean(merge_bytes, spark):
    vectors = with_singular_values(np.logspace(0, -9, 6), rows=500) + 3
    df = make_embeddings(spark, vectors).repartition(7)
    whitened = whiten(df, fit_whitening(df, merge_bytes=merge_bytes))
    actual = np.array([row.whitened for row in whitened.collect()])
    # The smallest variance is 1e-18 times the largest, below the precision of a covariance matrix.
    assert np.cov(actual.T, bias=True) == pytest.approx(np.eye(6), abs=1e-5)


def test_report_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (200, 12)) @ rng.integers(-3, 4, (12, 12)) + 10**9
    vectors[150:] = vectors[0]
    report = build_whitening_report(make_embeddings(spark, vectors, entry="long"), 8)
    rows = report.orderBy("vec_id", "component").toPandas()

    centred = (200 * vectors - vectors.sum(axis=0)) / 200
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 200)
    )
    expected = centred @ axes[:, :8] / np.sqrt(variances[:8])
    actual = rows.whitened.to_numpy().reshape(200, 8)
    assert actual * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-8
    )
    assert rows.component.tolist() == list(range(1, 9)) * 200 and set(rows.n) == {200}
    assert rows.explained[:8].tolist() == pytest.approx(
        variances[:8] / variances.sum(), rel=1e-12
    )
    deviations = ((200 * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    assert rows.deviation[::8].tolist() == deviations.tolist()
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-12


def test_deviation_is_exact_beyond_64_bits(spark):
    vectors = [[10**9, 1], [-(10**9), 2]] * 20
    row = build_whitening_report(
        make_embeddings(spark, vectors, entry="long"), 1
    ).first()
    assert (row.deviation, row.wide_deviation) == (None, (40 * 10**9) ** 2 + 20**2)


def test_returns_null_for_invalid_vectors_and_preserves_other_columns(spark):
    df = edge_case_embeddings(spark)
    model = fit_whitening(df)
    whitened = whiten(df, model)
    assert (model.count, model.sums) == (
        8,
        [36, 2, 4],
    ) and whitened.columns == df.columns
    lengths = [row.whitened and len(row.whitened) for row in whitened.collect()]
    assert lengths == [3] * 7 + [None] * 7 + [3, None]
    assert "Exchange" not in executed_plan(whitened)
    assert (
        build_whitening_report(
            df.withColumn("embedding", quantise_embedding(4)), 8
        ).count()
        == 8 * 3
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [([], 0), ([None], 0), ([[5, 7]] * 3, 0), ([[1, 2, 3], [2, 4, 6], [4, 8, 12]], 1)],
)
def test_components_exclude_zero_variance_directions(vectors, components, spark):
    report = build_whitening_report(make_embeddings(spark, vectors, entry="long"), 8)
    assert report.count() == len(vectors) * components


def test_identical_vectors_have_no_components_despite_mean_rounding(spark):
    assert fit_whitening(make_embeddings(spark, [[0.1, 0.7]] * 49)).axes.shape == (2, 0)


def test_job_whitens_sample_embeddings(spark):
    rows = jobs.whitened_embeddings(spark, sample_corpus("sf0.01")).collect()
    actual = np.array([row.whitened for row in rows])
    assert actual.T @ actual / len(actual) == pytest.approx(np.eye(64), abs=1e-12)


def test_saved_model_whitens_new_input_consistently(spark, tmp_path, output):
    source = sample_corpus("sf0.01")
    Output(spark, output).publish(
        "result", jobs.whitening_model(spark, source, components=5)
    )
    subset_df = spark.read.parquet(f"{source}/embeddings.parquet").where("vec_id < 3")
    subset_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected_df = jobs.whitened_embeddings(spark, source, components=4).where(
        "vec_id < 3"
    )
    actual_df = jobs.whitened_embeddings(spark, tmp_path, components=4, model=output)
    actual, expected = (
        [row.whitened for row in sorted(df.collect())]
        for df in (actual_df, expected_df)
    )
    assert np.shape(actual) == (3, 4) and np.array(actual) == pytest.approx(
        np.array(expected)
    )
