"""Test lattice hashing and near-duplicate links against all-pairs cosine similarity."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from estatebook.llm import jobs
from estatebook.llm.embeddings import lattice, near_copies, packs, sketches
from estatebook.llm.embeddings.near_copies import cluster_near_duplicates
from estatebook.llm.embeddings.vectors import normalize_rows, deduplicate_by_id
from estatebook.sources.filesystem import list_child_names
from estatebook.sources.scratch import materialize, get_scratch_folder
from tests.llm.support import make_embeddings, edge_case_embeddings, sample_corpus
from tests.support import executed_plan, collect_sorted_rows

RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def random_unit_vectors(rng, count, dimensions=32):
    return normalize_rows(rng.standard_normal((count, dimensions)))


def rotate_to_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector at the given cosine similarity to each input vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * normalize_rows(orthogonal)


def random_cluster(rng, count, cosine):
    return rotate_to_cosine(
        rng, random_unit_vectors(rng, 1).repeat(count, axis=0), cosine
    )


def brute_force(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    labels, prev_labels = np.arange(len(vectors)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(vectors)).min(axis=1),
            labels,
        )
    link_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, link_counts[i], label, i == label)
        for i, label in enumerate(labels.tolist())
    ]


def collect_groups(spark, vectors, **options):
    result_df = cluster_near_duplicates(make_embeddings(spark, vectors), **options)
    return sorted(collect_sorted_rows(result_df, *RESULT_COLUMNS))


def test_decode_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5000, 8))
    decoded = lattice.decode(points)
    assert np.all(decoded.sum(axis=1) % 2 == 0) and np.all(
        np.ptp(decoded % 1, axis=1) == 0
    )
    assert set(np.unique(decoded % 1)) == {0, 0.5}
    # A lattice point is the nearest if the input lies within all 240 facets of its Voronoi cell.
    assert len(lattice.NEIGHBOURS) == 240 and np.all(
        (points - decoded) @ lattice.NEIGHBOURS.T <= 1
    )


def test_probes_are_cells_of_next_nearest_lattice_points():
    points = np.random.default_rng(0).normal(0, 3, (50, 1, 8))
    neighbours = lattice.decode(points[:, 0])[:, None] + lattice.NEIGHBOURS
    nearest = np.linalg.norm(neighbours - points, axis=2).argsort(axis=1)[:, :3, None]
    expected = lattice.find_nearest_cells(
        np.take_along_axis(neighbours, nearest, 1).reshape(-1, 1, 8), 0
    )
    assert (
        lattice.find_nearest_cells(points, 3)[:, 1:].ravel().tolist()
        == expected.ravel().tolist()
    )


@pytest.mark.parametrize("count", [100, 10**6, 10**11])
def test_hash_has_high_recall_and_few_collisions_at_every_scale(count):
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(rng, 1000, 64)
    hasher = lattice.LatticeHash.plan(vectors, count, 0.95, 0.99, seed=1)
    left = hasher.cells(vectors)
    right = hasher.cells(rotate_to_cosine(rng, vectors, 0.95))
    assert ((left == right[:, :, :1]) | (right == left[:, :, :1])).any(
        axis=(1, 2)
    ).mean() >= 0.97
    cell_sizes = np.unique(left[:, :, 0], return_counts=True)[1]
    assert (
        cell_sizes * (cell_sizes - 1)
    ).sum() / cell_sizes.sum() <= 0.2 * 1000 / count + 1e-3


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    originals = random_unit_vectors(rng, 1000)
    rotated = rotate_to_cosine(rng, originals[:500], 0.95 + 1e-9), rotate_to_cosine(
        rng, originals[500:], 0.95 - 1e-9
    )
    vectors = np.vstack([originals, *rotated]) * rng.lognormal(0, 3, (2000, 1))
    actual, expected = np.array([collect_groups(spark, vectors), brute_force(vectors)])[
        :, :, 1
    ]
    assert expected.sum() == 1000 and np.all(actual <= expected) and actual.sum() >= 970


@pytest.mark.parametrize("cosine", [0.8, 0.95, 1.0])
def test_sketches_keep_pairs_at_threshold_and_prune_dissimilar_pairs(cosine):
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(rng, 20_000)
    base, near, far = map(
        sketches.sketch,
        (vectors, rotate_to_cosine(rng, vectors, cosine), vectors[::-1]),
    )
    near_diff, far_diff = (
        np.unpackbits((base ^ other).view(np.uint8), axis=1) for other in (near, far)
    )
    assert (
        near_diff.sum(axis=1) <= sketches.compute_max_hamming_distance(cosine)
    ).all()
    assert (
        far_diff.sum(axis=1) > sketches.compute_max_hamming_distance(cosine)
    ).mean() > 0.98


def test_dissimilar_vectors_in_same_cell_are_pruned_before_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_findings = packs.DenseClusters.findings

    def findings_spy(self, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_findings(self, pairs_df)

    monkeypatch.setattr(packs.DenseClusters, "findings", findings_spy)
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(rng, 3000, dimensions=64)
    df = make_embeddings(
        spark, np.vstack([vectors, rotate_to_cosine(rng, vectors[:10], 0.99)])
    )
    assert cluster_near_duplicates(df).filter(
        "NOT kept"
    ).count() == 10 and pair_counts == [10]


def test_duplicates_clusters_and_chains_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(packs, "_TILE_VECTORS", 16)
    rng = np.random.default_rng(0)
    chain = [random_unit_vectors(rng, 1)]
    while len(chain) < 40:
        chain.append(rotate_to_cosine(rng, chain[-1], 0.97))
    clusters = [
        random_cluster(rng, 150, cosine) for cosine in (1, 0.999, 0.985, 0.975, 0.96)
    ]
    vectors = rng.permutation(
        np.vstack([*chain, *clusters, random_unit_vectors(rng, 200)])
    )
    n_tables_before = len(list_child_names(spark, get_scratch_folder(spark)))
    assert collect_groups(spark, vectors, recall=1 - 1e-9) == brute_force(vectors)
    assert (
        len(list_child_names(spark, get_scratch_folder(spark))) - n_tables_before <= 5
    )


def test_cell_key_collisions_do_not_change_links(spark, monkeypatch):
    monkeypatch.setattr(lattice, "_MAX_KEY_BITS", 9)
    rng = np.random.default_rng(0)
    originals = random_unit_vectors(rng, 150)
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(rng, originals[:50], 0.99),
            rotate_to_cosine(rng, originals[50:], 0.94),
        ]
    )
    assert collect_groups(spark, vectors) == brute_force(vectors)


def test_deduplication_skips_shuffle_when_ids_are_unique(spark):
    df = make_embeddings(spark, random_unit_vectors(np.random.default_rng(0), 10))
    assert "Exchange" not in executed_plan(deduplicate_by_id(materialize(df)))


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    pair_dfs = []
    original_meeting_packs = near_copies._meeting_packs

    def meeting_packs_spy(*dfs):
        pair_dfs.append(materialize(original_meeting_packs(*dfs)))
        return pair_dfs[0]

    monkeypatch.setattr(near_copies, "_meeting_packs", meeting_packs_spy)
    monkeypatch.delattr(packs.DenseClusters, "_compared")
    vectors = np.vstack(
        [random_cluster(rng, 2000, 0.997), random_unit_vectors(rng, 1000)]
    )
    assert collect_groups(spark, vectors) == brute_force(vectors)
    assert pair_dfs[0].count() < 3 * len(vectors)


def test_invalid_rows_are_not_linked_and_other_columns_are_preserved(spark):
    df = edge_case_embeddings(spark)
    result_df = cluster_near_duplicates(df)
    assert sorted(result_df.columns) == sorted(df.columns)
    linked = [(0, 2, 0, True), (1, 2, 0, False), (1, 2, 0, False), (4, 2, 0, False)]
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (2, 2, 3, 5, 6, 7, 8, 9, 10, 11, None, None)
    ]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sorted(
        linked + singletons, key=repr
    )


def test_links_vectors_whose_squares_overflow_or_underflow(spark):
    vectors = [[1e300, 1e299], [1e-300, 0.0], [0.0, 1e-300]]
    assert collect_groups(spark, vectors) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_groups(spark, []) == []


def test_job_keeps_all_sample_corpus_vectors(spark):
    result_df = jobs.near_copy_vectors(spark, sample_corpus("sf0.01"))
    assert sorted(collect_sorted_rows(result_df)) == [
        (vec_id, 0, vec_id, True) for vec_id in range(500)
    ]


def test_task_code_unpickles_without_package_installed():
    pickled_code = cloudpickle.dumps([near_copies._hash_batches, packs._compare_tiles])
    script = "import pickle, sys; sys.modules['estatebook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_code, check=True)
