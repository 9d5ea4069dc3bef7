"""Test every operator on nulls, duplicates, very long texts, column collisions and empty input."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col

from estatebook.llm import (
    decontamination,
    fingerprints,
    kneser_ney,
    language,
    token_files,
    warc,
)
from estatebook.llm.embeddings import lattice, packs, pruning, whitening
from estatebook.llm.jaccard import JaccardJoin, frequencies, verification
from estatebook.llm.licenses import scan_licenses
from estatebook.llm.mixing import MixtureLevel, Mixture, mix_sources, word_count
from estatebook.llm.sharding import interleave_shards
from estatebook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import edge_case_documents, tokenizer_file
from tests.support import assert_same_rows


def toxicity(docs, folder):
    labels = docs.withColumn("toxic", (col("doc_id") % 2).cast("int"))
    return score_toxicity(docs, fit_toxicity(docs, labels))


def passages(docs, folder):
    items = docs.filter("length(text) < 100").withColumn("item_id", col("doc_id"))
    return decontamination.find_benchmark_passages(docs, items)


def archives(docs, folder):
    pages = docs.withColumns({"page_id": col("doc_id"), "url": col("lang")})
    warc.write_archives(pages.withColumn("payload", col("text")), folder)
    return warc.resolve_revisits(warc.read_records(docs.sparkSession, folder))


def tokens(docs, folder):
    token_files.write_token_files(
        docs, folder, tokenizer_file("word_bpe_49k.json"), 2, True
    )
    return token_files.read_token_files(docs.sparkSession, folder)


# Operators that preserve all rows and columns, with the columns each one adds or replaces.
COLUMN_ADDING_OPERATORS = {
    "licenses": (lambda docs, _: scan_licenses(docs), "n_words notices"),
    "toxicity": (
        toxicity,
        "toxic_log_likelihood ordinary_log_likelihood n_scored n_distinct score",
    ),
    "fingerprints": (
        lambda docs, _: docs.withColumn("tree", fingerprints.build_merkle_tree("text")),
        "tree",
    ),
    "mixing": (
        lambda docs, _: mix_sources(
            docs, Mixture([MixtureLevel("source", {})]), word_count()
        ),
        "epoch",
    ),
    "decontamination": (passages, "n_words item_ids spans n_hit contaminated"),
    "language": (
        lambda docs, _: language.identify_languages(
            docs, language.fit_language_filters(docs)
        ),
        "lang_pred score",
    ),
    "sharding": (lambda docs, _: interleave_shards(docs, 3), "shard slot"),
}

# Operators that derive a new table, with the number of duplicate rows each one drops.
TABLE_DERIVING_OPERATORS = {
    "jaccard": (lambda docs, _: JaccardJoin(docs).groups(), 0),
    "archives": (archives, 1),
    "tokens": (tokens, 0),
}


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_adds_result_columns_and_preserves_other_columns(name, spark, output):
    (operator, added_cols), docs = COLUMN_ADDING_OPERATORS[name], edge_case_documents(
        spark
    )
    result, added_cols = operator(docs, output), added_cols.split()
    passthrough_cols = [column for column in docs.columns if column not in added_cols]
    assert sorted(result.columns) == sorted(passthrough_cols + added_cols)

    rows = result.collect()
    assert all(row[column] is not None for row in rows for column in added_cols)
    passthrough_rows = [[row[column] for column in passthrough_cols] for row in rows]
    assert_same_rows(passthrough_rows, docs.drop(*added_cols).collect())


@pytest.mark.parametrize("name", TABLE_DERIVING_OPERATORS)
def test_preserves_row_count_except_for_dropped_duplicates(name, spark, output):
    (operator, n_dropped), docs = TABLE_DERIVING_OPERATORS[name], edge_case_documents(
        spark
    )
    assert len(operator(docs, output).collect()) == docs.count() - n_dropped


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS | TABLE_DERIVING_OPERATORS)
def test_empty_input_returns_empty_output(name, spark, tmp_path, output):
    operator, _ = (COLUMN_ADDING_OPERATORS | TABLE_DERIVING_OPERATORS)[name]
    edge_case_documents(spark).limit(0).write.parquet(f"{tmp_path}/empty")
    assert operator(spark.read.parquet(f"{tmp_path}/empty"), output).collect() == []


def test_task_code_unpickles_without_package_installed():
    task_code = [
        decontamination._scan,
        fingerprints._build_tree,
        frequencies._ShingleCounter,
        kneser_ney.ClassModels,
        language.LanguageFilters,
        lattice.LatticeHash,
        packs._compare_tiles,
        pruning.BandSearch,
        token_files._write_file,
        verification._verify_pair,
        warc._write_archive,
        whitening._qr_reduce_rows,
    ]
    script = "import pickle, sys; sys.modules['estatebook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task_code), check=True
    )
