"""Test hard negative mining and candidate pruning against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from estatebook.llm.embeddings.negatives import mine_hard_negatives
from estatebook.llm.embeddings.pruning import BandSearch, Block, compute_feasible_range
from estatebook.llm.embeddings.vectors import normalize_rows
from tests.llm.support import make_embeddings, edge_case_embeddings
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows


def brute_force(vectors, labels, anchors):
    for anchor in anchors:
        scores = (vectors * vectors[anchor]).sum(axis=1).tolist()
        ranked_ids = sorted(
            set(range(len(vectors))) - {anchor}, key=lambda i: (-scores[i], i)
        )
        negatives = [i for i in ranked_ids if labels[i] != labels[anchor]]
        for positive in [i for i in ranked_ids if labels[i] == labels[anchor]][:5]:
            pos_score = scores[positive]
            hard_negatives = [
                i
                for i in negatives
                if 50 * pos_score <= 100 * scores[i] <= 95 * pos_score
            ]
            for rank, negative in enumerate(hard_negatives[:3], start=1):
                yield anchor, positive, rank, negative, pos_score, scores[negative]


def random_vectors(kind, rng):
    if kind == "ties and zeros":
        return rng.integers(-2, 3, (400, 3)), rng.integers(0, 60, 400)
    vectors = rng.standard_normal((400, 6)) * rng.lognormal(0, 1.5, (400, 1))
    labels = rng.integers(0, 12, 400)
    vectors[::3], labels[::2] = vectors[0], 0
    return (
        vectors if kind == "fractions" else np.floor(64 * vectors).astype(int)
    ), labels


@pytest.mark.parametrize(
    "kind", ["hot label and copies", "ties and zeros", "fractions"]
)
def test_multi_block_mining_matches_brute_force(kind, spark):
    vectors, labels = random_vectors(kind, np.random.default_rng(0))
    df = make_embeddings(
        spark, vectors, labels, "double" if kind == "fractions" else "long"
    )
    mined_df = mine_hard_negatives(
        df, col("vec_id") % 4 == 0, block_bytes=60 * vectors[0].nbytes
    )
    expected = list(brute_force(vectors, labels, range(0, 400, 4)))
    assert len(expected) > 300
    assert_same_rows(mined_df.collect(), expected)
    assert (
        "Cartesian" not in (plan := executed_plan(mined_df))
        and "NestedLoop" not in plan
    )


def test_score_bounds_are_inclusive_and_ties_break_by_smallest_id(spark):
    vectors = [[1], [100], [96], [95], [49], [50], [50], [50], [-8]]
    df = make_embeddings(spark, vectors, [0, 0, 1, 1, 1, 2, 1, 2, 0], "long")
    assert collect_sorted_rows(mine_hard_negatives(df, col("vec_id") == 0)) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 5, 100, 50),
        (0, 1, 3, 6, 100, 50),
    ]


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    mined_df = mine_hard_negatives(edge_case_embeddings(spark), lit(True))
    # The zero vector always scores 0, which satisfies any percentage bounds on a positive score of 0.
    zero_vector_rows = [(3, 2, 1, 0, 0.0, 0.0), (3, 2, 2, 1, 0.0, 0.0)]
    assert collect_sorted_rows(mined_df) == [
        (0, 1, 1, 2, 16.0, 12.0),
        (1, 0, 1, 2, 16.0, 12.0),
        *zero_vector_rows,
    ]


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(make_embeddings(spark, []), lit(True)).collect() == []


def test_scores_beyond_53_bits_are_exact_and_overflow_raises(spark):
    scale = 2**30
    vectors = np.array(
        [[scale, 1], [scale, 0], [scale * 3 // 4, 1], [scale * 3 // 4, 2]]
    )
    mined_df = mine_hard_negatives(
        make_embeddings(spark, vectors, [0, 0, 1, 1], "long"), lit(True)
    )
    assert_same_rows(mined_df.collect(), brute_force(vectors, [0, 0, 1, 1], range(4)))
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(
            make_embeddings(spark, 4 * vectors, entry="long"), lit(True)
        )


def test_feasible_range_tightly_bounds_vectors_within_cosine_threshold():
    unit_vectors = normalize_rows(
        np.random.default_rng(0).standard_normal((200_000, 3))
    )
    for query, cosine in zip(unit_vectors, [-0.5, 0.0, 0.3, 0.9, 0.99]):
        neighbours = unit_vectors[unit_vectors @ query >= cosine]
        lower, upper = compute_feasible_range(query, np.array(cosine))
        assert np.all(
            (lower <= neighbours.min(axis=0)) & (neighbours.max(axis=0) <= upper)
        )
        assert np.all(upper - lower < np.ptp(neighbours, axis=0) + 0.02)


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(3, 0.0), (40, 2.0)], ids=["ranges", "lengths"]
)
def test_pruning_skips_most_pairs_without_losing_recall(dimensions, spread):
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.standard_normal((20_000, dimensions)))
    norms = rng.lognormal(0, spread, (20_000, 1))
    block = Block(np.arange(20_000), np.zeros(20_000), unit_vectors * norms)
    score_bounds = np.full((100, 1), 1e30)
    search = BandSearch(
        block.take(np.arange(100)), -score_bounds, score_bounds, 5, same_label=True
    )
    search.scan(block)

    scores = block.vectors[:100] @ block.vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert (
        search.results()["vec_id"].tolist()
        == (-scores).argsort()[:, :5].ravel().tolist()
    )
    assert search.verified < 0.02 * scores.size
