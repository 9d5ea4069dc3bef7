"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from estatebook.llm.jaccard import JaccardJoin, drop_near_copies, shingles
from estatebook.llm.jaccard.verification import count_overlap, suffix_overlap_bound
from estatebook.llm.words import offsets
from tests.llm.support import blank_separated_words, documents, random_words
from tests.support import assert_same_rows, collect_sorted_rows


def shingle_set(text, width):
    words = blank_separated_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force(texts, threshold_pct=80, width=5):
    """Return the expected rows of `JaccardJoin.groups` and `JaccardJoin.links`."""
    shingle_sets = {
        doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    groups, links, duplicate_ids = (
        {doc_id: {doc_id} for doc_id in shingle_sets},
        [],
        set(),
    )
    for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= threshold_pct * len(a | b):
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
            links.append((left_id, right_id, len(a & b) / len(a | b)))
            duplicate_ids |= {right_id} if a == b else set()
    rows = [
        (doc_id, len(shingle_sets[doc_id]), min(group))
        for doc_id, group in groups.items()
    ]
    return rows, [link for link in links if duplicate_ids.isdisjoint(link[:2])]


def generate_near_duplicates(seed):
    """Generate near-threshold edit chains, shared passages, duplicates and very short texts."""
    rng = random.Random(seed)
    passage = random_words(45, "passage")
    texts = [
        "a",
        "A ",
        "a b",
        "b a",
        "a b c d",
        "a b c d e",
        "a a a a a",
        "a a a a a a",
        "",
        None,
    ]
    for group_id in range(25):
        versions = [
            random_words(rng.choice([3, 8, 30, 120]), group_id)
            + passage * (group_id % 2)
        ]
        for _ in range(rng.randrange(14)):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_words(
                rng.randrange(3), rng.randrange(9)
            )
            versions.append(words or ["left"])
        texts += [rng.choice(" \n\t").join(words) for words in versions]
    doc_ids = [-(2**63), 2**63 - 1] * (seed % 2) + rng.sample(
        range(-500, 500), len(texts)
    )
    return dict(zip(doc_ids, reversed(texts)))


@pytest.mark.parametrize(("seed", "percent", "width"), [(0, 80, 5), (1, 50, 2)])
def test_groups_and_links_match_brute_force(seed, percent, width, spark):
    texts = generate_near_duplicates(seed)
    expected_groups, expected_links = brute_force(texts, percent, width)
    join = JaccardJoin(documents(spark, texts), percent / 100, width)
    assert len(expected_links) > 100
    assert_same_rows(join.groups().collect(), expected_groups)
    assert_same_rows(join.links().collect(), expected_links)


def test_link_counts_match_brute_force_including_exact_duplicates(spark):
    texts = generate_near_duplicates(4)
    shingle_sets = {doc_id: shingle_set(text, 5) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            (
                sum(100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets.values())
                - 1
                if a
                else 0
            ),
        )
        for doc_id, a in shingle_sets.items()
    ]
    assert len({n_links for _, n_links in expected}) > 5
    assert_same_rows(
        JaccardJoin(documents(spark, texts)).link_counts().collect(), expected
    )


def test_skew_handling_for_hot_shingles_preserves_links(spark, monkeypatch):
    monkeypatch.setattr(shingles, "_SAMPLING", 2)
    monkeypatch.setattr(shingles, "_HOT_SAMPLES", 3)
    texts = generate_near_duplicates(2)
    assert_same_rows(
        JaccardJoin(documents(spark, texts)).links().collect(), brute_force(texts)[1]
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(104, "met")
    other_words = random_words(104, "missed")
    long_doc = random_words(150_000, "long")
    docs = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        long_doc,
        [*long_doc, "more"],
        long_doc[:100_000],
    ]
    links_df = JaccardJoin(documents(spark, [" ".join(doc) for doc in docs])).links()
    assert_same_rows(links_df.collect(), [(0, 1, 0.8), (4, 5, 149_996 / 149_997)])


def test_large_component_needs_few_candidate_pairs_per_member(spark, monkeypatch):
    n_docs, words = 3000, random_words(90, "original")
    near_duplicates = [
        [*words[: n % 90], f"edit{n}", *words[n % 90 + 1 :]] for n in range(n_docs)
    ]
    overlapping = [words[:60] + random_words(40, n) for n in range(n_docs)]
    docs_df = documents(
        spark,
        [" ".join(doc) for doc in near_duplicates + [words] * n_docs + overlapping],
    )

    pair_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    sizes_df = JaccardJoin(docs_df).groups().groupBy("component_id").count()
    assert collect_sorted_rows(sizes_df.filter("count > 1")) == [(0, 2 * n_docs)]
    assert sum(pair_counts) < 3 * n_docs


def test_templated_document_pairs_are_pruned_before_verification(spark, monkeypatch):
    rng = random.Random(0)
    template = random_words(200, "form")
    pair_counts = []
    original_verify = JaccardJoin._verify

    def render_template():
        slots = {pos: f"slot{pos}value{rng.randrange(4)}" for pos in range(5, 200, 10)}
        return " ".join(slots.get(pos, word) for pos, word in enumerate(template))

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    for count in (400, 800):
        rendered = [render_template() for _ in range(count)]
        texts = dict(
            enumerate(rendered + [f"{text} postscript" for text in rendered[::10]])
        )
        links_df = JaccardJoin(documents(spark, texts)).links()
        assert_same_rows(links_df.collect(), brute_force(texts)[1])
    assert pair_counts[1] <= 2.5 * pair_counts[0] < 400


def test_suffix_filter_never_underestimates_and_rejects_low_overlap_pairs():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, 300)

    def make_suffix(ranks):
        return np.unique(ranks), offsets(weights[np.unique(ranks)])

    for _ in range(300):
        left, right = (
            make_suffix(rng.integers(0, 300, rng.integers(1, 200))) for _ in range(2)
        )
        exact_overlap = weights[np.intersect1d(left[0], right[0])].sum()
        assert (
            suffix_overlap_bound(left, right)
            >= count_overlap(left, right)
            == exact_overlap
        )
    assert (
        suffix_overlap_bound(
            make_suffix(np.arange(160)), make_suffix(np.arange(150, 300))
        )
        < 100
    )


def test_rows_with_null_or_conflicting_ids_are_not_linked(spark):
    text = "one two three four five six"
    other_text = "quite another text"
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, text),
        (3, other_text),
        (4, ""),
        (5, ""),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string")
    expected_rows = [
        (1, text),
        (None, text),
        (3, text),
        (3, other_text),
        (4, ""),
        (5, ""),
    ]
    assert_same_rows(drop_near_copies(docs_df).collect(), expected_rows)
    expected_counts = [(doc_id, int(doc_id in (1, 2))) for doc_id, _ in rows]
    assert_same_rows(JaccardJoin(docs_df).link_counts().collect(), expected_counts)
    assert JaccardJoin(docs_df.limit(0)).link_counts().isEmpty()


def test_rejects_out_of_range_similarity_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoin(documents(spark, ["text"]), 0)
