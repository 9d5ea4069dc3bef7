"""Test the corpus pipeline on the sample corpus plus synthetic test documents."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from estatebook import Output
from estatebook.llm.corpus import read_table
from estatebook.sources.scratch import materialize
from tests.llm.support import random_words, edge_case_documents, sample_corpus
from tests.support import assert_same_rows

ORIGINAL, COPY, NEAR_COPY, HALF_COPY, LEAK, MENTION, TOXIC = range(10**6, 10**6 + 7)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{sample_corpus('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    docs = tables["documents"]
    toxic_ids = {row["doc_id"] for row in tables["labels"].to_pylist() if row["toxic"]}
    words = random_words(200, "original")
    question = tables["benchmark"]["text"][0].as_py()
    synthetic_docs = {
        ORIGINAL: words,
        COPY: words,
        NEAR_COPY: [*words[:100], "edited", *words[101:]],
        HALF_COPY: words[:100] + random_words(100, "half"),
        LEAK: [*random_words(50, "leak"), question],
        MENTION: [*random_words(5000, "mention"), question],
        TOXIC: [row["text"] for row in docs.to_pylist() if row["doc_id"] in toxic_ids],
    }
    rows = [
        {"doc_id": doc_id, "text": " ".join(text)}
        for doc_id, text in synthetic_docs.items()
    ]
    tables["documents"] = pa.concat_tables(
        [docs, pa.Table.from_pylist(rows, docs.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def inputs(spark, corpus, tmp_path_factory):
    """Run the pipeline once and return each stage's input, plus the ``shards`` output."""
    stage_inputs = {}
    output = str(tmp_path_factory.mktemp("output"))

    def wrap_stage(name, stage):
        def capture_and_run(spark, docs, sf_dir):
            assert docs.inputFiles()
            stage_inputs[name] = materialize(docs)
            return stage(spark, docs, sf_dir)

        return name, capture_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
        )
        corpus_pipeline.main([corpus, output])
    return stage_inputs | {"shards": Output(spark, output).read("shards")}


def ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_filter_drops_target_documents_and_few_others(inputs):
    stage_ids = [set(ids(docs)) for docs in list(inputs.values())[:4]]
    dropped = [before - after for before, after in zip(stage_ids, stage_ids[1:])]
    synthetic_ids = [
        {doc_id for doc_id in doc_ids if doc_id >= ORIGINAL} for doc_ids in dropped
    ]
    assert synthetic_ids == [{TOXIC}, {COPY, NEAR_COPY}, {LEAK}]
    assert stage_ids[0] > stage_ids[1] > stage_ids[2] > stage_ids[3]
    assert all(len(doc_ids) < 0.2 * len(stage_ids[0]) for doc_ids in dropped)


def test_stage_inputs_match_documents_schema(spark, corpus, inputs):
    expected_dtypes = read_table(spark, corpus, "documents").dtypes
    for name, _ in corpus_pipeline.STAGES:
        assert inputs[name].dtypes == expected_dtypes


def test_shards_match_mixing_output(inputs):
    clean = ids(inputs["mixing"])
    mixed = ids(inputs["sharding"])
    assert set(mixed) < set(clean) and set(mixed.values()) == {1, 2}
    assert_same_rows(
        inputs["shards"].drop("shard", "slot").collect(), inputs["sharding"].collect()
    )
    sizes = [count for _, count in inputs["shards"].groupBy("shard").count().collect()]
    assert len(sizes) == 40 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_edge_case_rows_and_accepts_empty_input(name, stage, spark):
    docs = edge_case_documents(spark)
    source = sample_corpus("sf0.001")
    result = stage(spark, docs, source)
    added_cols = ("shard", "slot") if name == "sharding" else ()
    assert result.drop(*added_cols).dtypes == docs.drop(*added_cols).dtypes

    input_rows = docs.drop(*added_cols).collect()
    output_rows = result.drop(*added_cols).collect()
    if name == "mixing":
        assert output_rows and all(row in input_rows for row in output_rows)
    else:
        assert_same_rows(
            output_rows, input_rows[1:] if name == "near_duplicates" else input_rows
        )
    assert stage(spark, docs.limit(0), source).collect() == []
