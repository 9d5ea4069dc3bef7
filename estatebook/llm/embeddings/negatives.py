"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as a positive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, collect_list, floor, struct

from estatebook.llm.embeddings.search import BLOCK_BYTES, InnerProductIndex
from estatebook.sources.scratch import materialize


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    percent_range: tuple[int, int] = (50, 95),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mine hard negatives for each anchor using exact inner product search.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Rows are scored by inner product with the anchor and ranked by descending score, then ascending
    ID. An anchor's positives are the top ``num_positives`` other rows with its label. For each
    positive, the top ``num_negatives`` are selected from rows with a different label whose score is
    within ``percent_range`` of the positive's score. The upper bound excludes rows so similar that
    they are probably mislabelled. A positive with a score below zero gets no negatives.

    Rows missing an ID, a label or a valid vector are skipped. Rows with the same ID are
    deduplicated to the lowest by label and vector. Other columns are ignored, and empty input gives
    empty output. Each task holds ``block_bytes`` of anchors and the same amount of candidate rows.
    """
    if min(num_positives, num_negatives) < 1:
        raise ValueError("Ask for at least one positive and one negative.")
    index = InnerProductIndex(embeddings, block_bytes)
    anchor_ids = embeddings.filter(is_anchor).select(col("vec_id").cast("long"))
    anchors = materialize(index.rows.join(anchor_ids, "vec_id", "left_semi"))
    positives = index.best(
        anchors.withColumn("bands", index.any_score()), num_positives, True
    )

    low, high = _compute_score_bounds(col("score"), percent_range, index.score_type)
    band = struct(low.alias("low"), high.alias("high"), "vec_id", "score")
    positives_by_anchor = positives.filter(low <= high).groupBy(
        col("query_id").alias("vec_id")
    )
    queries = materialize(
        anchors.join(
            positives_by_anchor.agg(collect_list(band).alias("bands")), "vec_id"
        )
    )
    negatives = index.best(queries, num_negatives, False)
    return negatives.join(
        queries.selectExpr("vec_id AS query_id", "bands"), "query_id"
    ).selectExpr(
        "query_id AS anchor_id",
        "bands[band].vec_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "bands[band].score AS positive_score",
        "score AS negative_score",
    )


def _compute_score_bounds(
    score: Column, percent_range: tuple[int, int], score_type: str
) -> list[Column]:
    """Return the lower and upper bounds as percentages of ``score``; exact for integer scores."""
    if score_type == "double":
        return [score * percent / 100 for percent in percent_range]
    low, high = (
        score.cast("decimal(20, 0)") * percent / 100 for percent in percent_range
    )
    return [ceil(low).cast("long"), floor(high).cast("long")]
