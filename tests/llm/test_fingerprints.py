"""Test that Merkle roots reflect text equality and that tree diffs locate known edits."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, lit, reverse, when

from estatebook.llm.fingerprints import (
    find_edited_spans,
    tree_similarity,
    build_merkle_tree,
    build_revision_report,
)
from estatebook.llm.ordering import with_next_text
from tests.llm.support import documents, random_words


def random_sentences(count, seed):
    rng = random.Random(seed)
    endings = [". ", "! ", "。", ".\n", "?\n\n"]
    return [
        " ".join(random_words(6, f"{seed} {i}")) + rng.choice(endings)
        for i in range(count)
    ]


def compare(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    trees_df = pairs_df.select(
        build_merkle_tree("one").alias("one"), build_merkle_tree("other").alias("other")
    )
    diff_df = trees_df.select(
        find_edited_spans("one", "other"), tree_similarity("one", "other")
    )
    return [
        ([tuple(span) for span in spans], similarity)
        for spans, similarity in diff_df.collect()
    ]


def test_roots_are_equal_iff_texts_are_equal(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("a.\n #é", k=rng.randrange(7))) for _ in range(3000)]
    rows = (
        documents(spark, [*texts, None])
        .select("text", build_merkle_tree("text")["root"])
        .collect()
    )
    pairs = {(text or "", root) for text, root in rows}
    assert len(pairs) == len(set(texts)) == len({root for _, root in pairs})


def test_tree_diff_locates_edited_sentences(spark):
    old = random_sentences(400, "old")
    new = random_sentences(400, "old")
    edited_indices = [0, 57, 58, 399]
    for i in edited_indices:
        new[i] = "📈 " + new[i]
    offsets = [len("".join(new[:i])) for i in range(401)]

    ((spans, similarity),) = compare(spark, [("".join(new), "".join(old))])
    assert spans == [
        (offsets[a], offsets[b]) for a, b in [(0, 1), (57, 59), (399, 400)]
    ]
    changed_chars = sum(len(old[i] + new[i]) for i in edited_indices)
    assert similarity == pytest.approx(1 - changed_chars / len("".join(old + new)))


def test_insertions_deletions_and_moves(spark):
    first, second, added = "# One\nA b. C d.\n", "# Two\nE f.\n", "New.\n"
    diffs = compare(
        spark,
        [
            (first + added + second, first + second),
            (first + second, first + added + second),
            (second + first, first + second),
            (first, second),
            (first, None),
            (None, ""),
        ],
    )
    full_spans = [(0, len(first))]
    inserted_spans = [(len(first), len(first + added))]
    assert [spans for spans, _ in diffs] == [
        inserted_spans,
        [],
        [],
        full_spans,
        full_spans,
        [],
    ]
    assert [similarity for _, similarity in diffs[2:]] == [1, 0, 0, 1]
    assert 0.9 < diffs[0][1] == diffs[1][1] < 1


def test_insertion_in_plain_prose_preserves_most_section_digests(spark):
    sentences = random_sentences(2000, "plain")
    texts = ["".join(sentences), "".join(["A new start.\n", *sentences])]
    digest_rows = (
        documents(spark, texts).select(build_merkle_tree("text")["digests"]).collect()
    )
    old, new = (
        {row[0][i : i + 16] for i in range(0, len(row[0]), 16)} for row in digest_rows
    )
    assert len(new - old) <= 4


def test_detects_edit_to_last_character_of_long_text(spark):
    prefix = "".join(random_sentences(20_000, "long")) + "x" * 1_000_000 + ". "
    ((spans, similarity),) = compare(spark, [(prefix + "a", prefix + "b")])
    assert spans == [(len(prefix), len(prefix) + 1)] and similarity < 1


def test_compares_stored_trees_without_source_text(spark, tmp_path):
    trees_df = documents(spark, ["Kept. Old."]).select(
        build_merkle_tree("text").alias("tree")
    )
    trees_df.write.parquet(f"{tmp_path}/trees")
    stored_df = spark.read.parquet(f"{tmp_path}/trees")
    null_tree = when(lit(False), col("tree"))
    new_tree = build_merkle_tree(lit("Kept. Newer."))
    row = stored_df.select(
        find_edited_spans(new_tree, "tree"), tree_similarity("tree", null_tree)
    ).first()
    assert tuple(row) == ([(6, 12)], None)


@pytest.mark.parametrize("count", [0, 1, 300])
def test_report_compares_each_text_with_its_revision_and_next_text(count, spark):
    rng = random.Random(count)
    samples = [
        None,
        "",
        "x",
        *("".join(rng.choices("ab. \né📈", k=size)) for size in range(20)),
    ]
    texts = {
        doc_id: rng.choice(samples) for doc_id in rng.sample(range(-999, 999), count)
    }
    versions_df = with_next_text(documents(spark, texts)).withColumn(
        "edited", reverse("text")
    )
    rows = sorted(build_revision_report(versions_df).collect())

    ordered = [texts[doc_id] or "" for doc_id in sorted(texts)]
    roots = set()
    for row, text, next_text in zip(
        rows, ordered, ordered[1:] + ordered[:1], strict=True
    ):
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(text[::-1].encode()).hexdigest()
        assert (
            (text == text[::-1])
            <= row.near_edited
            <= 1
            >= row.near_next
            >= (text == next_text)
        )
        roots |= {(text, row.fingerprint), (text[::-1], row.edited_fingerprint)}
    assert len(roots) == len(dict(roots)) == len(set(dict(roots).values()))
