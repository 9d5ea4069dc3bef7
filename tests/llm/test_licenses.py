"""Test license scanning against a brute-force search at every word position."""

import math
import random

import pytest

from estatebook import Output
from estatebook.llm import jobs
from estatebook.llm.licenses import TEMPLATES, LicenseTemplate, scan_licenses, word_idf
from tests.llm.support import (
    alphanumeric_words,
    collect_by_doc_id,
    documents,
    uses_python_workers,
    sample_corpus,
)
from tests.support import executed_plan, collect_sorted_rows


def notices_by_brute_force(text):
    words = dict(enumerate(match[0] for match in alphanumeric_words(text)))
    for template_id, template in enumerate(TEMPLATES):
        keywords = [
            (pos, word)
            for pos, (word, mandatory) in enumerate(template.words())
            if mandatory
        ]
        for start in words:
            if all(
                words.get(start + pos - keywords[0][0]) == word
                for pos, word in keywords
            ):
                yield template_id, template.label, start


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(1)

    def random_fragment():
        words = [
            word for word, _ in rng.choice(TEMPLATES).words() if rng.random() < 0.9
        ]
        return (
            rng.choice([" ", "-", ",\n", "_"]).join(words[rng.randrange(4) :]).title()
        )

    texts = [
        " ".join(random_fragment() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    rows_by_id = collect_by_doc_id(scan_licenses(documents(spark, texts)))
    assert sum(len(row.notices) for row in rows_by_id.values()) > 200
    for doc_id, text in enumerate(texts):
        notices = rows_by_id[doc_id].notices
        assert sorted(notice[:3] for notice in notices) == sorted(
            notices_by_brute_force(text)
        )
        assert all(0 < notice.score <= 1 for notice in notices)


def test_scan_reports_positions_labels_and_scores(spark, tmp_path):
    apache_notice = "Licensed under the Apache License, Version 2.0"
    cases = {
        apache_notice: (8, 1, 3, 3, "apache", "apache,apache-2.0"),
        "cc CC-BY-SA, or the MIT\nlicense": (
            8,
            2,
            1,
            6,
            "cc-by,mit",
            "cc-by,cc-by-sa,mit",
        ),
        "the GNU Lesser General Public License": (6, 0, None, None, "", "lgpl"),
        "MİT license, mit licenses, émit license, mit\xa0license": (
            7,
            0,
            None,
            None,
            "",
            "",
        ),
        "word " * 300_000 + "MIT License": (300_002, 1, 300_000, 300_000, "mit", "mit"),
        "": (0, 0, None, None, "", ""),
        None: (0, 0, None, None, "", ""),
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    scan_df = jobs.license_scan(spark, tmp_path)
    rows_by_id = collect_by_doc_id(scan_df)
    assert [rows_by_id[doc_id][1:7] for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert rows_by_id[0].score == 1 > rows_by_id[4].score > rows_by_id[3].score == 0

    plan = executed_plan(scan_df)
    assert "Exchange" not in plan and not uses_python_workers(plan)


def test_document_frequency_counts_each_document_once(spark):
    docs_df = documents(spark, ["common common rare", "Common", "other", None])
    idf = word_idf(docs_df, [LicenseTemplate("own", "common {rare} {unseen}")])
    doc_freqs = {"common": 2, "rare": 1, "unseen": 0}
    assert idf == pytest.approx(
        {word: 1 + math.log(5 / (1 + n)) for word, n in doc_freqs.items()}
    )


def test_key_phrases_require_exact_offsets_and_optional_words_only_increase_score(
    spark,
):
    texts = ["free to share", "free and share", "free to to share", "free to"]
    template = LicenseTemplate("own", "{free} to {share}")
    idf = {"free": 1.0, "to": 1.0, "share": 2.0}
    rows_by_id = collect_by_doc_id(
        scan_licenses(documents(spark, texts), [template], idf)
    )
    scores = [
        [notice.score for notice in rows_by_id[doc_id].notices] for doc_id in range(4)
    ]
    assert scores == [[1.0], [0.75], [], []]


def test_rejects_template_without_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("own", "nothing is mandatory").words()


def test_stored_weights_reproduce_scan_without_recomputing_idf(
    spark, output, monkeypatch
):
    corpus_path = sample_corpus("sf0.001")
    Output(spark, output).publish(
        "result", jobs.license_word_weights(spark, corpus_path)
    )
    expected = collect_sorted_rows(jobs.license_scan(spark, corpus_path))
    monkeypatch.delattr("estatebook.llm.licenses.word_idf")
    assert (
        collect_sorted_rows(jobs.license_scan(spark, corpus_path, weights=output))
        == expected
    )
