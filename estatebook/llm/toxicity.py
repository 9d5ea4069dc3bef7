"""Score toxicity by the log-likelihood ratio of a toxic and a non-toxic language model."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    expr,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from estatebook.llm.columns import sanitize_text, with_struct_fields
from estatebook.llm.kneser_ney import ClassModels, Table, fit_class_models
from estatebook.sources.scratch import materialize

_LIKELIHOODS_SCHEMA = """
    toxic_log_likelihood double, ordinary_log_likelihood double, n_scored long, n_distinct long
"""
_LOG_RATIO_EXPR = "toxic_log_likelihood - ordinary_log_likelihood"
# Weight that shrinks a text's ratio toward the non-toxic baseline. One unusual word should not
# determine the result for a short or highly repetitive text.
_CONFIDENCE_EXPR = "n_distinct / (n_distinct + 100)"
# Log-odds against toxicity assigned to a typical non-toxic text.
_ORDINARY_LOG_ODDS = 4.0
# Minimum threshold, as a fraction of the distance from the non-toxic to the toxic median margin.
_MIN_DISTANCE = 1 / 8


class ToxicityModel(NamedTuple):
    """The toxic and non-toxic language models, with their calibration parameters.

    ``ordinary`` is the baseline: the median log-likelihood ratio of non-toxic texts. A text's margin
    is its ratio minus the baseline, weighted by confidence. The score is 0.5 at a margin of
    ``threshold``, and its log-odds increase by one for each increase of ``scale`` in the margin.
    """

    models: ClassModels
    ordinary: float
    threshold: float
    scale: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 3000,
    max_entries: int = 5_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model from ``(doc_id, toxic)`` labels, where ``toxic`` is 0 or 1.

    Trains on the full texts of a seeded sample of at most ``examples_per_class`` ids per class. The
    model is broadcast at about 80 bytes per entry, so one with more than ``max_entries`` bigrams is
    rejected, never truncated. Null labels, labels without a text and documents with conflicting
    labels are ignored, and duplicate labels count once. If either class has no examples, the model
    classifies everything as non-toxic.
    """
    valid_labels = materialize(
        labels.groupBy("doc_id")
        .agg(avg(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .filter("toxic IN (0, 1)")
        .select("doc_id", col("toxic").cast("boolean"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    toxic, non_toxic = (
        valid_labels.filter(condition).orderBy(*sample_order).limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    sample = sample.filter("text != ''").select(sanitize_text().alias("text"), "toxic")
    examples = materialize(sample.distinct())

    models = fit_class_models(examples, max_entries)
    scored = (
        _with_likelihoods(examples, models)
        .selectExpr("toxic", _LOG_RATIO_EXPR, _CONFIDENCE_EXPR)
        .toArrow()
    )
    is_toxic, ratios, confidences = (column.to_numpy() for column in scored.columns)
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(models, 0.0, np.inf, 1.0)
    prevalence = valid_labels.select(avg(col("toxic").cast("int"))).first()[0]
    baseline = float(np.median(ratios[~is_toxic]))
    margins = (ratios - baseline) * confidences
    return ToxicityModel(models, baseline, *_calibrate(margins, is_toxic, prevalence))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add both log-likelihoods, averaged over ``n_scored`` words, and a toxicity ``score``.

    Scores of 0.5 or higher are toxic. Only the text is read, and every word is scored regardless of
    text length or repetition. ``n_distinct``, the number of distinct trigrams, determines the
    confidence. No shuffle is needed, and identical texts get identical scores. A text that is null
    or has no words scores 0. Empty input returns an empty DataFrame.
    """
    margin = (expr(_LOG_RATIO_EXPR) - model.ordinary) * expr(_CONFIDENCE_EXPR)
    log_odds = (margin - model.threshold) / model.scale
    has_words = col("ordinary_log_likelihood") < 0
    score = when(has_words, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return _with_likelihoods(docs, model.models).withColumn("score", score)


def _with_likelihoods(docs: DataFrame, models: ClassModels) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(
        [tuple(table) for table in models]
    )
    schema = StructType.fromDDL(_LIKELIHOODS_SCHEMA)

    @arrow_udf(schema)
    def log_likelihoods(texts: pa.Array) -> pa.Array:
        stats = ClassModels(*map(Table._make, tables.value)).log_likelihoods(texts).T
        return pa.StructArray.from_arrays(
            [*stats[:2], *stats[2:].astype(np.int64)], schema.names
        )

    return with_struct_fields(docs, log_likelihoods(sanitize_text()))


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, prevalence: float
) -> tuple[float, float]:
    """Return the threshold that minimizes errors at the true class prevalence, and the scale.

    Non-toxic training examples fit the models better than unseen texts will, so the threshold is
    kept a minimum distance above their median margin.
    """
    gains = np.where(
        is_toxic, -prevalence / is_toxic.sum(), (1 - prevalence) / (~is_toxic).sum()
    )
    unique_margins, margin_indices = np.unique(margins, return_inverse=True)
    best_split = np.bincount(margin_indices, gains).cumsum().argmax()
    threshold = np.append(unique_margins, unique_margins[-1] + 1)[
        best_split : best_split + 2
    ].mean()
    non_toxic_median = np.median(margins[~is_toxic])
    toxic_median = np.median(margins[is_toxic])
    threshold = max(
        threshold, non_toxic_median + _MIN_DISTANCE * (toxic_median - non_toxic_median)
    )
    distance = np.median(np.abs(threshold - margins[~is_toxic]))
    return float(threshold), max(float(distance) / _ORDINARY_LOG_ODDS, 1e-12)
