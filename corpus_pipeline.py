"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing the corpus tables. All stages except the last preserve the
columns of ``docs``, regardless of their names. Empty input produces empty output.

    python corpus_pipeline.py <input directory> <output directory>
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from estatebook import Output, build_session
from estatebook.llm import recipe
from estatebook.llm.corpus import read_table
from estatebook.llm.decontamination import find_benchmark_passages
from estatebook.llm.jaccard import drop_near_copies
from estatebook.llm.mixing import mix_sources, word_count
from estatebook.llm.sharding import interleave_shards, write_shards
from estatebook.llm.toxicity import score_toxicity
from estatebook.sources.scratch import replace_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the corpus's labelled documents.

    Null and empty texts are kept, long texts are scored in full, and duplicates get the same score.
    """
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    model = recipe.train_toxicity_model(*training_tables)
    return (
        score_toxicity(_packed(docs, "text"), model)
        .filter("score < 0.5")
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the document with the lowest id in each near-duplicate cluster.

    Documents with no words or no id are not clustered and are kept. Long documents are compared
    in full.
    """
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept, long texts are scanned in full, and duplicates get the same result.
    """
    overlaps = find_benchmark_passages(
        _packed(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return overlaps.filter("NOT contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the training mixture weights.

    A null language or source forms its own group. Rows with the same id are kept or dropped
    together, and long documents are never split.
    """
    rows = _packed(docs, "doc_id", "text", "lang", "source")
    return mix_sources(rows, recipe.build_training_mixture(), word_count()).select(
        "row.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns and sort the rows by them.

    Duplicates go to different shards, a null source forms its own group, and length is ignored.
    """
    return interleave_shards(docs, recipe.NUM_SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet.

    Each intermediate result is deleted as soon as the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run all stages, and write the shards as the table ``shards`` below the output folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="the folder to write to")
    options = parser.parse_args(arguments)
    spark = build_session()
    write_shards(
        run_pipeline(spark, options.source),
        Output(spark, options.output).next_version("shards"),
    )


def _packed(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select the input columns plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select(*input_columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()
