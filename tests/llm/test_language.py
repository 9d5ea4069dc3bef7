"""Test language identification on synthetic languages and held-out documents."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from estatebook.llm import jobs
from estatebook.llm.corpus import read_table
from estatebook.llm.language import fit_language_filters, identify_languages
from tests.llm.support import collect_by_doc_id, documents, random_words, sample_corpus
from tests.support import executed_plan

# Use more than eight languages so the language bitmask spans multiple bytes.
VOCABULARIES = {f"l{i}": random_words(150, i) for i in range(10)} | {
    "cyrillic": random_words(150, 0, "абвгдежзиклмноп"),
    "han": random_words(150, 0, "的一是在不了有和人这中大为上个"),
}


def text(language, n_words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=n_words))


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (text(language, 200, seed), language)
        for language in VOCABULARIES
        for seed in range(5)
    ]
    rows += [(text("l3", 9000, 0), "l3"), (text("l0", 50, 0), None), (None, "silent")]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def filters(examples):
    return fit_language_filters(examples)


def test_identifies_unseen_text_in_every_language(spark, filters):
    texts = [text(language, 8, "unseen").upper() for language in VOCABULARIES]
    predictions_df = identify_languages(documents(spark, texts), filters)
    rows_by_id = collect_by_doc_id(predictions_df)
    assert [rows_by_id[doc_id].lang_pred for doc_id in range(len(texts))] == list(
        VOCABULARIES
    )
    assert all(0.3 < row.score <= 1 for row in rows_by_id.values())
    assert "Exchange" not in executed_plan(predictions_df)


def test_non_alphabetic_text_is_undetermined_and_unknown_text_gets_most_common_language(
    spark, filters
):
    rows_by_id = collect_by_doc_id(
        identify_languages(documents(spark, [None, "", "12 … 📈", "ΨΩ"]), filters)
    )
    assert [rows_by_id[doc_id][-2:] for doc_id in range(4)] == [("und", 0)] * 3 + [
        ("l3", 0)
    ]


def test_votes_match_exact_ngram_lookup(examples, filters):
    def extract_ngrams(doc_text):
        padded = f"   {doc_text}   ".encode()
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    counts_by_language = defaultdict(Counter)
    freqs_by_ngram = defaultdict(dict)
    for example_text, language in examples.dropna().collect():
        counts_by_language[language].update(extract_ngrams(example_text))
    for language, ngram_counts in counts_by_language.items():
        total = ngram_counts.total()
        for ngram in ngram_counts:
            freqs_by_ngram[ngram][language] = ngram_counts[ngram] / total

    for language in VOCABULARIES:
        query, votes = (
            f"{text(language, 30, 'probe')} {text('l1', 9, 'probe')} xyz",
            Counter(),
        )
        for freqs in map(freqs_by_ngram.__getitem__, extract_ngrams(query)):
            votes.update(
                lang for lang in freqs if 4 * freqs[lang] > max(freqs.values())
            )
        expected = [votes[lang] for lang in filters.languages]
        assert filters.votes(pa.array([query]))[0].tolist() == pytest.approx(
            expected, abs=0.01
        )


def test_ties_break_by_training_text_size_then_language_name(spark):
    rows = [("same words", language) for language in "accbb"]
    tied_filters = fit_language_filters(
        spark.createDataFrame(rows, "text string, lang string")
    )
    row = identify_languages(documents(spark, ["same"]), tied_filters).first()
    assert row[-2:] == ("b", pytest.approx(1 / 3))


def test_long_text_is_classified_without_truncation(spark, filters):
    docs_df = documents(spark, [text("l1", 100_000, 0) + " " + text("l2", 150_000, 0)])
    assert identify_languages(docs_df, filters).first().lang_pred == "l2"


def test_votes_are_corrected_for_false_positives_in_saturated_filters(examples):
    saturated_filters = fit_language_filters(examples, slot_bits=11)
    assert saturated_filters.false_positives.max() > 0.4
    unknown_text = " ".join(random_words(4000, 0, "jqwxyzþðŋħłøßΨΩλξ"))
    votes = saturated_filters.votes(pa.array([unknown_text, text("l5", 4000, 0)]))
    assert votes[0].max() < 0.1 * len(unknown_text.encode())
    assert saturated_filters.languages[votes[1].argmax()] == "l5"


def test_language_is_undetermined_without_training_examples(spark, examples):
    empty_filters = fit_language_filters(examples.limit(0))
    assert identify_languages(documents(spark, ["words"]), empty_filters).first()[
        -2:
    ] == ("und", 0)


def test_rejects_filters_exceeding_max_bytes(examples):
    with pytest.raises(ValueError, match="languages"):
        fit_language_filters(examples, slot_bits=13, max_bytes=11 * 1024)


def test_held_out_accuracy_on_sample_corpus(spark):
    corpus_path = sample_corpus("sf0.01")
    predictions_df = jobs.language_id(spark, corpus_path).where("held_out")
    results_pdf = predictions_df.join(
        read_table(spark, corpus_path, "documents"), "doc_id"
    ).toPandas()
    assert len(results_pdf) > 200
    assert (results_pdf.lang_pred == results_pdf.lang).mean() > 0.97
