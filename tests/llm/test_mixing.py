"""Test source mixing against hand-computed token quotas and plain Python per-leaf sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from estatebook.llm import jobs, recipe
from estatebook.llm.mixing import (
    MixtureLevel,
    Mixture,
    compute_leaf_quotas,
    mix_sources,
)
from tests.llm.support import sample_corpus
from tests.support import assert_same_rows, collect_sorted_rows

LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2, ("books", "en"): 4}),
    MixtureLevel("source", {}),
]


def compute_quotas(spark, supply, mixture):
    rows = [(path.split("/"), tokens) for path, tokens in supply.items()]
    quotas_df = compute_leaf_quotas(
        spark.createDataFrame(rows, "path array<string>, supply long"), mixture
    )
    return {"/".join(row.path): row.quota for row in quotas_df.collect()}


@pytest.mark.parametrize(
    ("scarce", "expected"),
    [
        ({}, [300, 300, 300, 240, 60]),
        ({"web/en/a": 100}, [100, 500, 300, 240, 60]),
        ({"web/en/a": 100, "web/en/b": 150}, [100, 150, 650, 240, 60]),
        (
            {"web/en/a": 100, "web/en/b": 150, "web/de/a": 200},
            [100, 150, 200, 600, 150],
        ),
    ],
    ids=["enough", "a source lacks", "a language lacks", "a domain lacks"],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    scarce, expected, spark
):
    leaves = ["web/en/a", "web/en/b", "web/de/a", "books/en/c", "books/de/c"]
    supply = dict.fromkeys([*leaves, "spam/en/d"], 5000) | scarce
    assert compute_quotas(spark, supply, Mixture(LEVELS, tokens=1200)) == dict(
        zip(leaves, expected)
    )


@pytest.mark.parametrize("seed", range(2))
def test_quotas_match_token_by_token_allocation(seed, spark):
    rng = random.Random(seed)
    weights = {name: rng.randint(1, 5) for name in "abcdefghi"}
    paths = {"".join(map(rng.choice, ("abc", "def", "ghi"))) for _ in range(25)}
    supply = {path: rng.choice([50, 400, 9000]) for path in sorted(paths)}

    allocated = Counter()
    for _ in range(15_000):
        node, eligible_paths = "", [
            path for path in supply if allocated[path] < 2 * supply[path]
        ]
        for depth in range(3):
            children = sorted(
                {path[: depth + 1] for path in eligible_paths if path.startswith(node)}
            )
            node = min(
                children,
                key=lambda child: (allocated[child] + 0.5) / weights[child[-1]],
            )
            allocated[node] += 1

    mixture = Mixture(
        [MixtureLevel(level.column, weights) for level in LEVELS], 15_000, max_epochs=2
    )
    actual = compute_quotas(
        spark, {"/".join(path): tokens for path, tokens in supply.items()}, mixture
    )
    assert actual == pytest.approx(
        {"/".join(path): allocated[path] for path in supply}, abs=2
    )


def test_quotas_are_capped_at_max_epochs_when_corpus_is_exhausted(spark):
    mixture = Mixture(LEVELS, tokens=10**6, max_epochs=2.5)
    assert compute_quotas(spark, {"web/en/a": 100, "books/en/c": 10}, mixture) == {
        "web/en/a": 250,
        "books/en/c": 25,
    }


def test_each_leaf_samples_seeded_shuffle_prefix_closest_to_quota(spark, configure):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["small", "other", None]
    rows = [
        (doc_id, rng.choice(sources), rng.randrange(1, 90)) for doc_id in range(3000)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    mixture = Mixture(
        [MixtureLevel("source", {"small": 2, None: 0.5})], 45_000, max_epochs=3, seed=7
    )

    expected = []
    for source, quota in {
        "hot": 10_000,
        "small": 20_000,
        "other": 10_000,
        None: 5_000,
    }.items():
        leaf_df = docs_df.filter(col("source").eqNullSafe(source))
        epochs_df = leaf_df.withColumn("epoch", explode(lit([0, 1, 2])))
        for row in epochs_df.sort(
            "epoch", xxhash64(lit(7), "epoch", "doc_id")
        ).collect():
            if 2 * quota <= row.size:
                break
            expected.append(row)
            quota -= row.size
    assert {row.epoch for row in expected} == {0, 1, 2}

    assert_same_rows(mix_sources(docs_df, mixture, col("size")).collect(), expected)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert_same_rows(
        mix_sources(docs_df.repartition(5), mixture, col("size")).collect(), expected
    )


def test_rows_with_same_id_are_sampled_together_and_empty_documents_use_no_quota(spark):
    rows = [(i // 2, "pairs", 5) for i in range(40)]
    rows += [(50, "full", 100), (51, "full", None), (52, "full", 0), (53, "void", 0)]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    sampled_ids = defaultdict(list)
    for row in mix_sources(
        docs_df, Mixture([MixtureLevel("source", {})], 200), col("size")
    ).collect():
        sampled_ids[row.source].append(row.doc_id)
    assert (len(sampled_ids["pairs"]), len(set(sampled_ids["pairs"]))) == (20, 10)
    assert sorted(sampled_ids["full"]) == [50, 51, 52] and not sampled_ids["void"]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture([MixtureLevel("source", {"a": -1})])


def test_sample_corpus_mixture_matches_domain_weights(spark):
    mixed_df = jobs.source_mixture(spark, sample_corpus("sf0.1"), tokens=2_000_000)
    tokens_by_domain = dict(
        collect_sorted_rows(mixed_df.groupBy("domain").sum("n_tokens"))
    )
    expected = {
        domain: 20_000 * weight for domain, weight in recipe.DOMAIN_WEIGHTS.items()
    }
    assert tokens_by_domain == pytest.approx(expected, rel=0.03)
