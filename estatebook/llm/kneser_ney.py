"""Kneser-Ney language models for toxic and ordinary text, estimated from pooled counts.

Each model backs off from bigram to unigram to stem, so a rare or unseen form of an insult is
scored using its other forms.

Independently trained models differ by chance on thousands of rare n-grams and in the language mix
of their training data. That noise outweighs the few discriminative words, so both models are built
from pooled counts, with each count split between the classes. An n-gram uses its observed split
only to the extent that independent documents support it. Otherwise it shrinks towards the split of
its backoff n-gram, and a stem towards that of the whole sample.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    exp,
    lit,
    log,
    struct,
    when,
)

from estatebook.llm.words import ALPHANUMERICS, HashedWords, splitmix64, chunk_texts
from estatebook.operators.joins import lookup
from estatebook.sources.scratch import materialize

# Stems, and the words within a stem, are 32-bit hashes. The vocabulary includes unseen values.
VOCABULARY_SIZE = 2**32

_STEM_BYTES = 5
_DISCOUNT = 0.75
_START_OF_TEXT = 0
# Minimum odds ratio for an n-gram to be considered indicative of a class.
_SIGNIFICANT_ODDS = 3.0

_CLASSES = ["toxic", "ordinary"]
_OCCURRENCES_SCHEMA = """
    new_word boolean, new_pair boolean,
    before int, after int, history int, word int, stem int, toxic boolean
"""


class Table(NamedTuple):
    """Lookup table with one value per key and class. The last row is the default for unknown keys."""

    keys: pd.Index
    values: np.ndarray

    @classmethod
    def of(cls, keys, entries: pd.DataFrame, default) -> "Table":
        """Build a table from keys, their entries (one column per class) and a default value."""
        return cls(
            pd.Index(keys), np.vstack([entries[_CLASSES], np.broadcast_to(default, 2)])
        )

    def at(self, keys: np.ndarray) -> np.ndarray:
        """Look up the row for each key."""
        return self.values.take(self.keys.get_indexer(keys), axis=0)


class ClassModels(NamedTuple):
    """Per-class models: P(word | history) = pairs + backoffs(history) * (words + stems)."""

    pairs: Table
    backoffs: Table
    words: Table
    stems: Table

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: the mean word log-probability under each class, the word
        count and the number of distinct trigrams ending at those words."""
        return np.concatenate(
            [self._score(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    def _score(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        (history, word, stem), text_indices = _ngram_keys(words), words.owners()
        probs = self.words.at(word) + self.stems.at(stem)
        probs *= self.backoffs.at(history)
        probs += self.pairs.at(_pair_key(history, word))
        log_prob_sums = [
            np.bincount(text_indices, log_probs, len(texts))
            for log_probs in np.log(probs).T
        ]
        distinct_counts = np.bincount(
            text_indices, _is_first_in_text(words.ngrams(3), text_indices), len(texts)
        )
        return np.column_stack(
            [
                *(log_prob_sums / np.maximum(words.counts, 1)),
                words.counts,
                distinct_counts,
            ]
        )


def fit_class_models(examples: DataFrame, max_entries: int) -> ClassModels:
    """Fit both class models on ``(text, toxic)`` examples.

    The models store every bigram, word and stem seen at least twice. The remaining probability
    mass goes to the backoff, so each model still sums to one. Nothing else is pruned: a table that
    needs more than ``max_entries`` entries raises ``ValueError``.
    """
    bigrams = materialize(_count_pairs(examples))
    sum_exprs = [
        _sum_or_zero(name) for name in bigrams.drop("history", "word", "stem").columns
    ]
    words = materialize(
        bigrams.groupBy("word").agg(F.min("stem").alias("stem"), *sum_exprs)
    )
    distinct_counts = F.count("*").alias("words"), count_distinct("stem").alias("stems")
    totals = words.select(*distinct_counts, *sum_exprs).first()

    priors = {
        "share": lit((totals.seen_toxic + 1) / (totals.seen + 2)),
        "docs_share": lit((totals.word_docs_toxic + 1) / (totals.word_docs + 2)),
    }
    # A document counts towards a stem once per distinct word form it contains.
    stems = _estimate_class_shares(
        words.groupBy("stem").agg(*sum_exprs).withColumns(priors), "word", totals.stems
    )
    words = _estimate_class_shares(
        lookup(words, stems.select("stem", *priors), "stem"), "word", totals.words
    )
    bigrams = _estimate_class_shares(
        lookup(bigrams, words.select("word", *priors), "word"), "pair", totals.pairs
    )
    class_shares = materialize(
        bigrams.selectExpr("history", "word", "stem", "seen", "share AS toxic")
    )
    return _build_model_tables(
        class_shares.withColumn("ordinary", 1 - col("toxic")), max_entries
    )


def _count_pairs(examples: DataFrame) -> DataFrame:
    """Count each bigram's occurrences, and how often it or its last word is new to a document.

    Word occurrences are deduplicated by the two preceding words, then by the two following words.
    A passage therefore has the same weight however often it is copied, even if copies are edited.
    """
    occurrences = examples.select("text", "toxic").mapInArrow(
        _extract_occurrences, _OCCURRENCES_SCHEMA
    )
    for context in ("before", "after"):
        dedup_keys = [context, "word", "toxic"]
        representative = F.max(struct(*occurrences.drop(*dedup_keys).columns)).alias(
            "first"
        )
        occurrences = (
            occurrences.groupBy(*dedup_keys)
            .agg(representative)
            .select("word", "toxic", "first.*")
        )
    conditions = {
        "seen": lit(True),
        "pair_docs": col("new_pair"),
        "word_docs": col("new_word"),
    }
    conditions |= {
        f"{name}_toxic": condition & col("toxic")
        for name, condition in conditions.items()
    }
    return occurrences.groupBy("history", "word").agg(
        F.min("stem").alias("stem"),
        lit(1).alias("pairs"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def _estimate_class_shares(ngrams: DataFrame, level: str, num_tests: int) -> DataFrame:
    """Replace the backoff priors in ``share`` and ``docs_share`` with per-n-gram toxic shares.

    ``share`` moves towards the observed value according to a likelihood-ratio test on document
    counts. The evidence required grows with ``num_tests`` to correct for multiple comparisons.
    """
    doc_count = col(f"{level}_docs")
    toxic_count = col(f"{level}_docs_toxic")
    prior = col("share")
    doc_prior = col("docs_share")

    def deviance(count: Column, expected: Column) -> Column:
        return when(count > 0, 2 * count * log(count / expected)).otherwise(0.0)

    def g_statistic(count: Column, base_rate: Column) -> Column:
        expected = (
            doc_count
            * _SIGNIFICANT_ODDS
            * base_rate
            / (1 + (_SIGNIFICANT_ODDS - 1) * base_rate)
        )
        total_deviance = deviance(count, expected) + deviance(
            doc_count - count, doc_count - expected
        )
        return when(count > expected, total_deviance).otherwise(0.0)

    statistic = g_statistic(toxic_count, doc_prior) + g_statistic(
        doc_count - toxic_count, 1 - doc_prior
    )
    weight = 1 / (1 + exp(math.log(num_tests + 1) - statistic))
    observed = (col("seen_toxic") + prior) / (col("seen") + 1)
    return ngrams.withColumns(
        {
            "share": prior + weight * (observed - prior),
            "docs_share": (toxic_count + doc_prior) / (doc_count + 1),
        }
    )


def _build_model_tables(bigram_counts: DataFrame, max_entries: int) -> ClassModels:
    """Discount and normalise ``(history, word, stem, seen)`` counts using their class shares."""
    count = col("seen")

    def collect_entries(df: DataFrame) -> pd.DataFrame:
        entries = df.where(count > 1).limit(max_entries + 1).toArrow()
        if len(entries) > max_entries:
            raise ValueError(
                "The model outgrows max_entries. Raise that, or use fewer examples."
            )
        return entries.to_pandas()

    def estimate_lower_order(higher_order: DataFrame, key: str) -> pd.DataFrame:
        """Estimate continuation probabilities from the distinct n-grams backing off to each key."""
        class_totals = higher_order.select(*map(_sum_or_zero, _CLASSES)).first()
        discount_factor = 1 - _DISCOUNT / F.count("*")
        probs = (
            (discount_factor * F.sum(name) / class_totals[name]).alias(name)
            for name in _CLASSES
        )
        return collect_entries(
            higher_order.groupBy(key).agg(F.count("*").alias("seen"), *probs)
        )

    history_totals = bigram_counts.groupBy("history").agg(
        *(F.sum(count * col(name)).alias(f"all_{name}") for name in _CLASSES)
    )
    bigram_probs = lookup(
        bigram_counts.where(count > 1), history_totals, "history"
    ).withColumns(
        {
            name: (count - _DISCOUNT) * col(name) / col(f"all_{name}")
            for name in _CLASSES
        }
    )
    bigrams = collect_entries(bigram_probs.select(bigram_counts.columns))
    backoffs = 1 - bigrams.groupby("history")[_CLASSES].sum()

    mean_shares = (avg(name).alias(name) for name in _CLASSES)
    words = estimate_lower_order(bigram_counts, "word")
    stems = estimate_lower_order(
        bigram_counts.groupBy("word", "stem").agg(*mean_shares), "stem"
    )
    # Spread each order's remaining probability mass uniformly over all stems and each stem's words.
    per_word, per_stem = (
        (1 - rows[_CLASSES].sum()) / VOCABULARY_SIZE for rows in (words, stems)
    )
    return ClassModels(
        Table.of(
            _pair_key(bigrams["history"].to_numpy(), bigrams["word"].to_numpy()),
            bigrams,
            0,
        ),
        Table.of(backoffs.index, backoffs, 1),
        Table.of(words["word"], words, 0),
        Table.of(
            stems["stem"], (stems[_CLASSES] + per_stem) * per_word, per_stem * per_word
        ),
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
    ):
        words = _words(sub_batch["text"])
        (history, word, stem), text_indices = _ngram_keys(words), words.owners()
        trigrams = words.ngrams(3).astype(np.int32)
        has_right_context = words.places + 2 < words.counts[text_indices]
        columns = {
            "new_word": _is_first_in_text(words.hashes, text_indices),
            "new_pair": _is_first_in_text(words.ngrams(2), text_indices),
            "before": trigrams,
            "after": np.where(has_right_context, np.roll(trigrams, -2), trigrams),
            "history": history,
            "word": word,
            "stem": stem,
            "toxic": sub_batch["toxic"].take(text_indices),
        }
        yield pa.record_batch(columns)


def _words(texts: pa.Array) -> HashedWords:
    return HashedWords(pc.utf8_lower(texts), ALPHANUMERICS)


def _is_first_in_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    return ~pd.Index(hashes + splitmix64(text_indices)).duplicated()


def _ngram_keys(words: HashedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the history, word and stem hashes at each position."""
    word = words.hashes.astype(np.int32)
    history = np.where(words.places > 0, np.roll(word, 1), _START_OF_TEXT)
    return history, word, words.beginnings(_STEM_BYTES).astype(np.int32)


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 32) + second
