"""Mix sources to target weights by allocating a token budget hierarchically.

Each level of the tree is a column, usually domain, language and source. A node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings first, and to the
parent's siblings only once all children are exhausted. Each leaf then samples its documents epoch
by epoch, with a separate seeded order per epoch, until its quota is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from estatebook.llm.ordering import hash_bucket, exclusive_running_sum
from estatebook.operators.joins import lookup
from estatebook.sources.scratch import materialize

_RADIX_BITS = 6


class MixtureLevel(NamedTuple):
    """One level of the tree: the column that identifies its nodes, and their relative weights.

    Weights are keyed by node value or by full path, which takes precedence. Unlisted nodes default
    to 1, and a weight of 0 excludes the subtree.
    """

    column: Column | str
    weights: Mapping[str | None | tuple[str | None, ...], float]


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus, with the tree's ``levels`` ordered from root to leaf.

    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. No leaf is
    sampled more than ``max_epochs`` times, so a small corpus may fall short of the budget.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = [weight for level in self.levels for weight in level.weights.values()]
        if (
            not self.levels
            or min(self.tokens or 0, self.share, self.max_epochs, *weights) < 0
        ):
            raise ValueError(
                "A mixture needs at least one level, and nothing may be negative."
            )

    def path(self) -> Column:
        """Return a document's leaf path as an array of its level values, from root to leaf."""
        columns = (
            col(name) if isinstance(name, str) else name for name, _ in self.levels
        )
        return array(*(column.cast("string") for column in columns))

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at the first ``depth`` elements of the ``path`` column."""
        level_weights = self.levels[depth - 1].weights
        weight = when(lit(False), 0.0)
        for node in sorted(level_weights, key=lambda node: not isinstance(node, tuple)):
            names = node if isinstance(node, tuple) else (node,)
            path_suffix = F.slice("path", depth - len(names) + 1, len(names))
            expected_suffix = lit(list(names)).cast("array<string>")
            weight = weight.when(
                path_suffix == expected_suffix, float(level_weights[node])
            )
        return weight.otherwise(1.0)


def word_count() -> Column:
    """Count the words in the ``text`` column, as a proxy when token counts are unavailable."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")


def mix_sources(docs: DataFrame, mixture: Mixture, token_count: Column) -> DataFrame:
    """Return one row per document for each zero-based ``epoch`` in which it is sampled.

    ``token_count`` is the document size. A leaf's last epoch ends at the document boundary nearest
    its quota. The sampling order depends only on the seed, the epoch and ``doc_id``. Per-leaf
    cutoffs are computed from ids and sizes alone, then used to filter the documents.

    A null level value is a regular node. Documents of null or zero size use no budget and are
    sampled in the usual order, unless their leaf has no tokens. Rows with a duplicate or null
    ``doc_id`` all count, and are included or excluded together within a leaf. Documents are never
    truncated: one is included whole if more than half of it fits the quota. Empty input returns an
    empty DataFrame.
    """
    size = greatest(token_count.cast("long"), lit(0)).alias("tokens")
    doc_sizes = materialize(docs.select(mixture.path().alias("path"), "doc_id", size))
    leaf_totals = doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply"))
    cutoffs = materialize(
        _find_epoch_cutoffs(
            doc_sizes,
            materialize(compute_leaf_quotas(leaf_totals, mixture)),
            mixture.seed,
        )
    )

    docs = docs.drop("epoch")
    keyed_docs = docs.select(
        struct("*").alias("row"), mixture.path().alias("path"), "doc_id"
    )
    key = _sampling_key(mixture.seed)
    cutoff_key = col("last_draw")
    in_partial_epoch = (key < cutoff_key) | ((key == cutoff_key) & col("takes_last"))
    num_epochs = col("full_epochs") + when(in_partial_epoch, 1).otherwise(0)
    epochs = when(num_epochs > 0, sequence(lit(0), num_epochs - 1))
    return lookup(keyed_docs, cutoffs, "path").select(
        "row.*", explode(epochs).alias("epoch")
    )


def compute_leaf_quotas(leaf_totals: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a token ``quota`` to each ``(path, supply)`` leaf with positive supply and weight."""
    leaf_totals = materialize(leaf_totals)
    depths = range(1, len(mixture.levels) + 1)
    budget = mixture.tokens
    if budget is None:
        budget = mixture.share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)

    leaves = leaf_totals.filter("supply > 0")
    nodes = None
    for depth in depths:
        leaves = leaves.filter(mixture.weight(depth) > 0)
    for depth in depths:
        children = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * float(mixture.max_epochs)).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": mixture.weight(depth),
                }
            )
        )
        if nodes is None:
            nodes = _allocate_budget(children.withColumn("budget", lit(float(budget))))
        else:
            nodes = _allocate_budget(
                children.join(nodes.toDF("parent", "budget"), "parent")
            )
    quota = F.round("budget").cast("long").alias("quota")
    return leaves.join(nodes, "path").select("path", "supply", quota)


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: every child gets min(capacity, level * weight).

    Children saturate in order of capacity / weight. Each child gives a candidate level by assuming
    that all preceding children are saturated. A candidate never exceeds the true level and is exact
    for the first unsaturated child, so the true level is the maximum candidate.
    """
    capacity = col("capacity")
    weight = col("weight")
    parent_window = Window.partitionBy("parent")
    order_by = [capacity / weight, col("path")]
    remaining_window = parent_window.orderBy(*(column.desc() for column in order_by))
    remaining = col("budget") - exclusive_running_sum("capacity", ["parent"], order_by)
    candidates = children.withColumn(
        "level", remaining / F.sum(weight).over(remaining_window)
    )
    budget = least(capacity, F.max("level").over(parent_window) * weight)
    return candidates.select("path", budget.alias("budget"))


def _find_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's full epoch count, partial-epoch cutoff key and whether it is inclusive.

    Uses radix selection instead of a sort. Tokens are summed over a few buckets of the sampling
    key, and only the bucket containing the quota boundary is subdivided. Each task therefore sees
    only a few rows per leaf, regardless of leaf size.
    """
    epoch_plans = quotas.selectExpr(
        "path", "int(quota DIV supply) AS full_epochs", "quota % supply AS wanted"
    )
    candidates = lookup(doc_sizes, epoch_plans, "path", "inner").withColumn(
        "draw", _sampling_key(seed)
    )
    max_leaf_rows = (
        doc_sizes.groupBy("path").count().agg(F.max("count")).first()[0] or 0
    )
    for bits in range(_RADIX_BITS, max_leaf_rows.bit_length(), _RADIX_BITS):
        candidates = candidates.withColumn("slice", hash_bucket("draw", 1 << bits))
        cutoff_buckets = materialize(
            _find_quota_boundary(candidates, "slice").drop("tokens")
        )
        candidates = materialize(
            lookup(
                candidates.drop("wanted"), cutoff_buckets, ["path", "slice"], "inner"
            )
        )
    cutoff_keys = _find_quota_boundary(candidates, "draw").selectExpr(
        "path", "draw AS last_draw", "2 * wanted > tokens AS takes_last"
    )
    return epoch_plans.drop("wanted").join(cutoff_keys, "path", "left")


def _find_quota_boundary(candidates: DataFrame, group_col: str) -> DataFrame:
    """Find the group in which each leaf reaches its quota, and the tokens ``wanted`` from it."""
    totals = candidates.groupBy("path", "wanted", group_col).agg(
        F.sum("tokens").alias("tokens")
    )
    remaining = col("wanted") - exclusive_running_sum("tokens", ["path"], [group_col])
    return totals.withColumn("wanted", remaining).filter(
        "0 < wanted AND wanted <= tokens"
    )


def _sampling_key(seed: int) -> Column:
    """Return the seeded hash that orders documents within their leaf's partial epoch."""
    return xxhash64(lit(seed), "full_epochs", "doc_id")
