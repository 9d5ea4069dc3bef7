"""Test toxicity scoring on held-out documents. The small corpora use made-up words as insults."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from estatebook.llm import jobs
from estatebook.llm.corpus import read_table
from estatebook.llm.kneser_ney import VOCABULARY_SIZE
from estatebook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import collect_by_doc_id, documents, random_words, sample_corpus
from tests.support import executed_plan, collect_sorted_rows

ORDINARY = random_words(300, "ordinary")
INSULTS = ["zorg", "blexy", "quunk", "quunker"]


def text(seed, toxic, length=60):
    rng = random.Random(seed)
    words = rng.choices(ORDINARY, k=length)
    for position in rng.sample(range(length), length // 20 if toxic else 0):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def examples(spark):
    labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(300)}
    return (
        documents(spark, {doc_id: text(doc_id, labels[doc_id]) for doc_id in labels}),
        labels,
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    docs, labels = examples
    return fit_toxicity(docs, make_labels(spark, labels.items()))


def test_classifies_unseen_texts_regardless_of_length(spark, model):
    cases = [
        (toxic, length) for toxic in (False, True) for length in (40, 60, 500, 200_000)
    ]
    scored = score_toxicity(
        documents(spark, [text(str(case), *case) for case in cases]), model
    )
    actual = collect_by_doc_id(scored)
    assert [actual[doc_id].score >= 0.5 for doc_id in range(8)] == [
        toxic for toxic, _ in cases
    ]
    assert "Exchange" not in executed_plan(scored)


def test_empty_and_out_of_vocabulary_texts_are_non_toxic(spark, model):
    actual = collect_by_doc_id(
        score_toxicity(documents(spark, [None, "", "?!", "全然 neu"]), model)
    )
    assert [actual[doc_id].score for doc_id in range(3)] == [0, 0, 0]
    assert actual[3].score < 0.5


def test_scoring_is_case_insensitive(model):
    original, upper = model.models.log_likelihoods(
        pa.array([text(0, True), text(0, True).upper()])
    )
    assert "É" in text(0, True).upper() and original.tolist() == upper.tolist()


def test_long_texts_are_not_truncated(model):
    prefix = text("long", False, 100_000)
    scores = model.models.log_likelihoods(pa.array([prefix, prefix + " zorg" * 50]))
    assert scores[1, 0] - scores[1, 1] > scores[0, 0] - scores[0, 1]


def test_probabilities_sum_to_one_for_each_class_and_history(model):
    bigrams, backoffs, words, stems = model.models
    unseen_mass = (VOCABULARY_SIZE - len(stems.keys)) * stems.values[-1]
    stem_mass = VOCABULARY_SIZE * (stems.values[:-1].sum(axis=0) + unseen_mass)
    assert words.values.sum(axis=0) + stem_mass == pytest.approx([1, 1])

    histories = backoffs.keys.get_indexer((bigrams.keys.to_numpy() + 2**31) >> 32)
    bigram_mass = np.column_stack(
        [np.bincount(histories, col) for col in bigrams.values[:-1].T]
    )
    assert len(bigram_mass) > 100
    assert bigram_mass + backoffs.values[:-1] == pytest.approx(
        np.ones_like(bigram_mass)
    )


def test_unseen_word_form_backs_off_to_stem(spark, model):
    texts = [f"{text('forms', False, 19)} {form}" for form in ("quunkest", "quonkest")]
    actual = collect_by_doc_id(score_toxicity(documents(spark, texts), model))
    assert actual[0].score > 0.5 > actual[1].score


def test_ignores_null_duplicate_conflicting_and_unmatched_labels(
    spark, examples, model
):
    docs, labels = examples
    extra_docs = documents(
        spark, {900: text(900, True), 901: text(901, True), 902: None}
    )
    invalid_labels = [(900, None), (901, 0), (901, 1), (999, 1), (None, 1)]
    refitted = fit_toxicity(
        docs.union(docs).union(extra_docs),
        make_labels(spark, [*labels.items()] * 2 + invalid_labels),
    )
    test_texts = pa.array([text("probe", toxic) for toxic in (False, True)])
    expected = model.models.log_likelihoods(test_texts)
    assert refitted.models.log_likelihoods(test_texts) == pytest.approx(expected)
    assert refitted.threshold == pytest.approx(model.threshold)


def test_fit_limits_sample_size_and_rejects_oversized_model(spark, examples):
    docs = examples[0]
    labels = make_labels(spark, examples[1].items())
    assert (
        0
        < len(fit_toxicity(docs, labels, examples_per_class=1).models.words.keys)
        <= 60
    )
    with pytest.raises(ValueError, match="outgrows max_entries"):
        fit_toxicity(docs, labels, examples_per_class=1, max_entries=3)


def test_scores_every_occurrence_of_repeated_words(spark, model):
    texts = [text("start", False, 899) + " zorg" * repeats for repeats in (3, 30, 5000)]
    low, medium, high = sorted(score_toxicity(documents(spark, texts), model).collect())
    assert (low.n_scored, medium.n_scored, high.n_scored) == (902, 929, 5899)
    assert low.score < 0.5 < high.score and low.score < medium.score


def toxic_shares(labeled_docs):
    """Yield each bigram with its count and toxic share, assuming no trigram is repeated."""
    term_freqs = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for words, toxic in labeled_docs.items():
        bigrams = list(zip(("", *words), words))
        for counts, doc_words, doc_bigrams in (
            (term_freqs, words, bigrams),
            (doc_freqs, set(words), set(bigrams)),
        ):
            stems = [word.encode()[:5] for word in doc_words]
            for term in [*doc_bigrams, *doc_words, *stems, *[None] * len(stems)]:
                counts[term][toxic] += 1
    n_terms_by_type = Counter(map(type, term_freqs))

    def smooth_shares(term, share, doc_share):
        total, g_statistic = doc_freqs[term].total(), 0
        for toxic, prior in ((1, doc_share), (0, 1 - doc_share)):
            count = doc_freqs[term][toxic]
            threshold = 3 * prior / (1 + 2 * prior)
            cells = [(count, threshold), (total - count, 1 - threshold)] * (
                count > total * threshold
            )
            g_statistic += sum(
                2 * n * math.log(n / total / prob) for n, prob in cells if n
            )
        weight = 1 / (1 + (n_terms_by_type[type(term)] + 1) * math.exp(-g_statistic))
        observed = (term_freqs[term][1] + share) / (term_freqs[term].total() + 1)
        return share + weight * (observed - share), (doc_freqs[term][1] + doc_share) / (
            total + 1
        )

    priors = [
        (counts[None][1] + 1) / (counts[None].total() + 2)
        for counts in (term_freqs, doc_freqs)
    ]
    for bigram in [term for term in term_freqs if isinstance(term, tuple)]:
        share, _ = smooth_shares(
            bigram,
            *smooth_shares(bigram[1], *smooth_shares(bigram[1].encode()[:5], *priors)),
        )
        yield bigram, term_freqs[bigram].total(), share


def kneser_ney(bigrams):
    """Return a P(word | history) function for one class from bigram counts and class shares."""
    followers = defaultdict(dict)
    histories = defaultdict(list)
    forms = defaultdict(list)
    for (history, word), count, share in bigrams:
        followers[history][word] = count, share
        histories[word].append(share)
    for word, shares in histories.items():
        forms[word.encode()[:5]].append(np.mean(shares))

    def apply_discount(entries):
        total = sum(count * share for count, share in entries.values())
        probs = {
            key: (n - 0.75) * share / total
            for key, (n, share) in entries.items()
            if n > 1
        }
        return (
            lambda key, lower_order: probs.get(key, 0)
            + (1 - sum(probs.values())) * lower_order
        )

    word_model, stem_model = (
        apply_discount(
            {key: (len(shares), np.mean(shares)) for key, shares in order.items()}
        )
        for order in (histories, forms)
    )

    def compute_probability(history, word):
        stem_prob = stem_model(word.encode()[:5], 1 / VOCABULARY_SIZE) / VOCABULARY_SIZE
        return apply_discount(followers[history])(word, word_model(word, stem_prob))

    return compute_probability


def test_log_likelihoods_match_reference_implementation(spark):
    labeled_docs, seen_trigrams = {}, set()
    for number in range(150):
        words = (
            f"n{number}",
            *text(number, number % 3 == 0).split(),
            f"e{number}",
            "end",
        )
        trigrams = set(zip(words, words[1:], words[2:]))
        if len(trigrams) == len(words) - 2 and trigrams.isdisjoint(seen_trigrams):
            labeled_docs[words], seen_trigrams = (
                int(number % 3 == 0),
                seen_trigrams | trigrams,
            )
    docs = documents(spark, [" ".join(words) for words in labeled_docs])
    models = fit_toxicity(
        docs, make_labels(spark, enumerate(labeled_docs.values()))
    ).models

    shares = list(toxic_shares(labeled_docs))
    reference = kneser_ney(shares), kneser_ney(
        (bigram, count, 1 - share) for bigram, count, share in shares
    )
    for test_text in (
        text(3, True),
        text("new", False),
        "quunkest unheard " + "zorg " * 40,
    ):
        bigrams = list(zip(["", *test_text.split()], test_text.split()))
        expected = [
            np.mean([math.log(prob(*bigram)) for bigram in bigrams])
            for prob in reference
        ]
        (actual,) = models.log_likelihoods(pa.array([test_text]))
        assert actual[:3].tolist() == pytest.approx([*expected, len(bigrams)], rel=1e-9)


def test_scores_are_zero_without_toxic_examples(spark, examples):
    docs, _ = examples
    one_class_model = fit_toxicity(docs, make_labels(spark, [(1, 0), (2, 0)]))
    assert collect_sorted_rows(
        score_toxicity(docs, one_class_model).select("score").distinct()
    ) == [(0.0,)]


# In the larger corpus, 6 of the 97 held-out toxic documents have no toxic word, capping F1 at 0.968.
@pytest.mark.parametrize(("scale", "least_f1"), [("sf0.01", 0.85), ("sf0.1", 0.96)])
def test_held_out_f1_meets_minimum_on_sample_corpus(scale, least_f1, spark):
    source = sample_corpus(scale)
    scored = jobs.toxicity_scores(spark, source).where("held_out")
    rows = scored.join(read_table(spark, source, "labels"), "doc_id").toPandas()
    true_positives = (rows.predicted & rows.toxic).sum()
    assert 2 * true_positives / (rows.predicted.sum() + rows.toxic.sum()) >= least_f1
    assert rows.score.between(0, 1).all()
