"""Jobs that run each operator over a full table. Every job takes ``(spark, source)``.

``source`` is a directory containing the tables listed in `corpus.read_table`. Jobs that write files
put them under ``output``, which defaults to a new directory in the cluster's shared storage.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from estatebook.llm import recipe
from estatebook.llm.columns import get_shuffle_partitions
from estatebook.llm.corpus import read_table, get_table_size_bytes
from estatebook.llm.decontamination import find_benchmark_passages
from estatebook.llm.embeddings.near_copies import cluster_near_duplicates
from estatebook.llm.embeddings.negatives import mine_hard_negatives
from estatebook.llm.embeddings.vectors import quantise_embedding
from estatebook.llm.embeddings.whitening import Whitening, fit_whitening, whiten
from estatebook.llm.fingerprints import build_merkle_tree
from estatebook.llm.jaccard import JaccardJoin
from estatebook.llm.language import fit_language_filters, identify_languages
from estatebook.llm.licenses import FAMILIES, NOTICES, scan_licenses, word_idf
from estatebook.llm.mixing import mix_sources, word_count
from estatebook.llm.sharding import interleave_shards, write_shards
from estatebook.llm.token_files import read_token_files, write_token_files
from estatebook.llm.toxicity import score_toxicity
from estatebook.llm.warc import read_records, resolve_revisits, write_archives
from estatebook.sources.output import Output
from estatebook.sources.scratch import materialize


def license_word_weights(spark: SparkSession, source: str) -> DataFrame:
    """Compute the IDF of each word in the licence templates, for reuse in later scans."""
    idf = word_idf(read_table(spark, source, "documents"))
    return spark.createDataFrame(idf.items(), "word string, idf double")


def license_scan(
    spark: SparkSession, source: str, weights: str | None = None
) -> DataFrame:
    """Find the licences mentioned in each document and their positions.

    ``n_base`` counts licence family matches, ``first_word`` and ``last_word`` are the positions of
    the first and last, and ``base_labels`` lists the families. ``labels`` also includes versions
    and other notices. ``score`` measures how closely the best notice matches its template.

    ``weights`` is the output path of `license_word_weights`. It saves one of the two passes.
    """
    idf = None if weights is None else dict(_read_job_output(spark, weights).collect())
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    family_matches = F.filter(
        "notices", lambda notice: notice["template"] < len(FAMILIES)
    )
    return (
        scan_licenses(docs, FAMILIES + NOTICES, idf)
        .withColumn("families", family_matches)
        .select(
            "doc_id",
            "n_words",
            size("families").cast("long").alias("n_base"),
            array_min("families.word").alias("first_word"),
            array_max("families.word").alias("last_word"),
            _listed("families.label").alias("base_labels"),
            _listed("notices.label").alias("labels"),
            coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        )
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity model on the non-holdout labels and score every document."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    model = recipe.train_toxicity_model(docs, read_table(spark, source, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's fingerprint and a Merkle tree for comparison with later versions."""
    trees = read_table(spark, source, "documents").withColumn(
        "tree", build_merkle_tree("text")
    )
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def near_copy_groups(
    spark: SparkSession, source: str, similarity: float = 0.8
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return JaccardJoin(read_table(spark, source, "documents"), similarity).groups()


def source_mixture(
    spark: SparkSession, source: str, tokens: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch that includes it."""
    docs = read_table(spark, source, "documents")
    token_counts = materialize(
        docs.select("doc_id", "lang", "source", word_count().alias("n_tokens"))
    )
    mixture = recipe.build_training_mixture(tokens, seed)
    return mix_sources(token_counts, mixture, col("n_tokens")).select(
        "doc_id",
        mixture.path()[0].alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return find_benchmark_passages(docs, read_table(spark, source, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed("item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Fit language filters on the non-holdout documents and predict every document's language."""
    docs = read_table(spark, source, "documents")
    is_holdout = recipe.is_language_holdout()
    filters = fit_language_filters(docs.filter(~is_holdout))
    predictions = identify_languages(docs.select("doc_id", "text"), filters)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def web_archive(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and return the record metadata.

    Writes to ``archives``.
    """
    pages = read_table(spark, source, "pages").selectExpr(
        "page_id", "url", "html AS payload"
    )
    output_dir = Output(spark, output).next_version("archives")
    write_archives(pages, output_dir)
    records = read_records(spark, output_dir, payloads=False).drop("record_id", "url")
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
    by_word: bool = True,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Export all documents as token ids, then read back each document's offset and checksum.

    Writes to ``tokens``: one file per ``file_bytes`` of stored documents, and at least one per
    task. A relative ``tokenizer`` path is resolved against ``TOKENIZER_DIR``. Disable ``by_word``
    for tokenizers that preserve whitespace.
    """
    output_dir = Output(spark, output).next_version("tokens")
    tokenizer = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    docs = read_table(spark, source, "documents")
    table_bytes = get_table_size_bytes(spark, source, "documents")
    file_count = max(get_shuffle_partitions(docs), math.ceil(table_bytes / file_bytes))
    write_token_files(docs, output_dir, tokenizer, end_id, by_word, file_count)
    exported_docs = read_token_files(spark, output_dir)
    return exported_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_assignment(
    spark: SparkSession, source: str, shards: int = recipe.NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot, preserving the corpus's source mix in every shard.

    ``size`` is the text length in bytes plus 16 bytes of record overhead. Shards are balanced by
    row count, as recorded in ``law``. Assignments are not stable when a shard is added, so
    ``grown_shard`` is null.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    records = read_table(spark, source, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return interleave_shards(records, shards, seed=seed).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def shard_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    shards: int = recipe.NUM_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write documents using the `shard_assignment` layout and count them by shard and source.

    Writes to ``shards``.
    """
    sharded_docs = interleave_shards(
        read_table(spark, source, "documents"), shards, seed=seed
    )
    exported_docs = write_shards(
        sharded_docs, Output(spark, output).next_version("shards")
    )
    return exported_docs.groupBy("shard", "source").agg(count("*").alias("n_documents"))


def whitening_model(
    spark: SparkSession, source: str, components: int | None = None
) -> DataFrame:
    """Fit a reusable PCA whitening model with the top ``components`` axes (all by default)."""
    return fit_whitening(read_table(spark, source, "embeddings"), components).to_table(
        spark
    )


def whitened_embeddings(
    spark: SparkSession,
    source: str,
    components: int | None = None,
    model: str | None = None,
) -> DataFrame:
    """Project embeddings onto the top principal axes (all by default), scaled to unit variance.

    ``model`` is the output path of `whitening_model`. If set, its axes are used instead of fitting
    new ones, so queries or later embeddings are comparable with those the model was fitted on.
    """
    embeddings = read_table(spark, source, "embeddings")
    if model is None:
        whitening = fit_whitening(embeddings, components)
    else:
        whitening = Whitening.from_table(_read_job_output(spark, model))
    return whiten(
        embeddings, whitening._replace(axes=whitening.axes[:, :components])
    ).drop("embedding")


def hard_negatives(
    spark: SparkSession, source: str, anchor_every: int = 50, steps: int = 256
) -> DataFrame:
    """Mine training triplets for the vectors whose id is a multiple of ``anchor_every``.

    Values are first quantised to ``steps`` levels per unit, rounding down, so scores are exact.
    """
    embeddings = read_table(spark, source, "embeddings").withColumn(
        "embedding", quantise_embedding(steps)
    )
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def near_copy_vectors(
    spark: SparkSession, source: str, cosine: float = 0.95
) -> DataFrame:
    """Cluster near-duplicates by cosine similarity and mark each cluster's lowest id as kept."""
    clusters = cluster_near_duplicates(read_table(spark, source, "embeddings"), cosine)
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def _read_job_output(spark: SparkSession, output: str) -> DataFrame:
    """Read the job result that a previous CLI run saved under ``output``."""
    if (result := Output(spark, output).read("result")) is None:
        raise FileNotFoundError(f"{output} holds no result")
    return result


def _listed(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")


JOBS = {
    job.__name__: job
    for job in (
        license_word_weights,
        license_scan,
        toxicity_scores,
        document_fingerprints,
        near_copy_groups,
        source_mixture,
        benchmark_contamination,
        language_id,
        web_archive,
        token_export,
        shard_assignment,
        shard_export,
        whitening_model,
        whitened_embeddings,
        hard_negatives,
        near_copy_vectors,
    )
}
