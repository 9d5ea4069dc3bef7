"""Test automaton-based decontamination against a brute-force sliding-window search."""

import random
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from estatebook.llm.decontamination import find_benchmark_passages
from tests.llm.support import (
    alphanumeric_words,
    collect_by_doc_id,
    documents,
    random_words,
)
from tests.support import executed_plan


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force(text, items, window):
    words = [match[0] for match in alphanumeric_words(text)]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in alphanumeric_words(item_text)]
        width = min(len(item_words), window)
        ngrams = [
            item_words[i : i + width]
            for i in range(len(item_words) - width + 1)
            if width
        ]
        for i in range(len(words)):
            if words[i : i + width] in ngrams:
                hit_positions |= set(range(i, i + width))
                item_ids |= {str(item_id)} - {"None"}
    return len(words), hit_positions, sorted(item_ids)


@pytest.mark.parametrize("window", [1, 4, 7])
def test_hits_item_ids_and_offsets_match_brute_force(window, spark):
    rng = random.Random(0)

    def random_text(word_count):
        tokens = rng.choices(["a", "A", "ab", "é", "É", "📈", "1"], k=word_count)
        return "".join(
            token + rng.choice([" ", "\n", " - ", "_", "\x00"]) for token in tokens
        )

    items = [(item_id, random_text(rng.randint(2, 9))) for item_id in range(25)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, random_text(2)),
        (101, None),
        (102, "?!"),
    ]
    texts = [random_text(rng.randrange(60)) for _ in range(200)] + [None, "..."]
    input_dfs = documents(spark, texts), make_benchmark(spark, items)
    result_df = find_benchmark_passages(*input_dfs, window=window)
    for row in result_df.collect():
        n_words, hits, item_ids = brute_force(row.text, items, window)
        assert (row.n_words, row.n_hit, row.item_ids) == (n_words, len(hits), item_ids)
        words = alphanumeric_words(row.text)
        for first, count, start, end in row.spans:
            assert hits >= set(range(first, first + count)) and not hits & {
                first - 1,
                first + count,
            }
            assert (start, end) == (
                words[first].start(),
                words[first + count - 1].end(),
            )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_words = random_words(20, "item")
    word_lists = [
        random_words(247, 0) + item_words[7:],
        random_words(248, 0) + item_words[7:],
        item_words[:12],
        random_words(200_000, 0) + item_words,
    ]
    docs_df = documents(spark, [" ".join(words) for words in word_lists])
    result_df = find_benchmark_passages(
        docs_df, make_benchmark(spark, [(1, " ".join(item_words))])
    )
    rows_by_id = collect_by_doc_id(result_df)
    assert [
        (rows_by_id[doc_id].n_hit, rows_by_id[doc_id].contaminated)
        for doc_id in range(4)
    ] == [
        (13, True),
        (13, False),
        (0, False),
        (20, False),
    ]
    assert "Exchange" not in executed_plan(result_df)


def test_matches_questions_and_answers_separately_with_original_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "What is the tallest tree?", "The coast redwood.")],
        "item_id string, question string, answer string",
    )
    text = "📈 So: WHAT is the\ntallest tree?! Well… the coast-redwood"
    row = find_benchmark_passages(
        documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is the\ntallest tree",
        "the coast-redwood",
    ]
    assert row.item_ids == ["q1"]


def test_empty_benchmark_flags_no_contamination(spark):
    row = find_benchmark_passages(
        documents(spark, ["two words"]), make_benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.spans, row.contaminated) == (2, 0, [], False)


def test_20_mb_benchmark_scans_corpus_once_without_materializing_it(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = random_words(30_000, "large")
    items = [rng.choices(vocabulary, k=rng.randint(3, 100)) for _ in range(48_000)]
    benchmark_data = {
        "item_id": range(len(items)),
        "text": [" ".join(words) for words in items],
    }
    assert len("".join(benchmark_data["text"]).encode()) > 20_000_000
    pq.write_table(pa.table(benchmark_data), tmp_path / "benchmark")
    word_lists = [
        [
            word
            for item in rng.sample(items, 3)
            for word in item[rng.randrange(2) :][:20]
        ]
        for _ in range(300)
    ]
    documents(spark, [" ".join(words) for words in word_lists]).write.parquet(
        f"{tmp_path}/corpus"
    )
    docs_df, benchmark_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("corpus", "benchmark")
    )

    ngram_index = {}
    expected = [(set(), set()) for _ in word_lists]
    for doc_id, words in enumerate(word_lists):
        for start, end in combinations(range(len(words) + 1), 2):
            if end - start <= 13:
                ngram_index.setdefault(tuple(words[start:end]), []).append(
                    (doc_id, range(start, end))
                )
    for item_id, words in enumerate(items):
        for start in range(max(len(words) - 12, 1)):
            for doc_id, positions in ngram_index.get(
                tuple(words[start : start + 13]), ()
            ):
                expected[doc_id][0].update(positions)
                expected[doc_id][1].add(str(item_id))

    result_df = find_benchmark_passages(docs_df, benchmark_df)
    actual = [
        (row.n_hit, row.item_ids)
        for _, row in sorted(collect_by_doc_id(result_df).items())
    ]
    assert actual == [(len(hits), sorted(item_ids)) for hits, item_ids in expected]
    assert set(result_df.inputFiles()) == set(docs_df.inputFiles())
    assert executed_plan(result_df).count("ArrowEvalPython") == 1
    with pytest.raises(ValueError, match="needs max_automaton_bytes"):
        find_benchmark_passages(docs_df, benchmark_df, max_automaton_bytes=1 << 20)
