"""Exact, block-partitioned inner-product search of many queries against all rows.

Rows are partitioned into norm tiers (``shelf``), and a query probes only the tiers whose norms are
large enough to reach its lowest band. A same-label search is also restricted to the label's hash
partition (``lane``). Each tier's rows and queries are hashed by id into blocks of bounded size, so
hot labels or vectors do not cause skew. `pruning` searches each block pair and returns only its top
rows. Neither side is broadcast, and the cross join of vectors is never materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    ceil,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from estatebook.llm.columns import get_shuffle_partitions
from estatebook.llm.embeddings.pruning import BandSearch, Block
from estatebook.llm.embeddings.vectors import (
    deduplicate_by_id,
    to_matrix,
    select_valid_embeddings,
)
from estatebook.llm.words import places
from estatebook.operators.joins import lookup
from estatebook.operators.ranking import top_per_group
from estatebook.sources.scratch import materialize

BLOCK_BYTES = 32 << 20

_MIN_BLOCK_SIZE = 256
_NUM_NORM_TIERS = 16
# Norms shrink by this factor from one tier to the next; the last tier holds all remaining rows.
_NORM_TIER_RATIO = 1.5
_NORM_TIER_KEY = ["lane", "shelf"]
_BLOCK_PAIR_KEY = [*_NORM_TIER_KEY, "query_block", "row_block"]
_VECTOR_COLUMNS = ["vec_id", "label", "embedding"]


class InnerProductIndex:
    """A search index over valid, labelled vectors, deduplicated by id.

    Scores are exact 64-bit integers for integer vectors, and doubles otherwise.

    Attributes:
        rows: ``(vec_id, label, embedding, length)``, with the label replaced by its hash.
        score_type: The SQL type of the scores.
    """

    def __init__(self, embeddings: DataFrame, block_bytes: int = BLOCK_BYTES):
        valid_df, self._dimensions = select_valid_embeddings(
            embeddings, col("vec_id").cast("long"), "label"
        )
        deduplicated_df = deduplicate_by_id(valid_df.filter("label IS NOT NULL"))
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        derived_columns = {"label": xxhash64("label"), "length": sqrt(squared_norm)}
        self.rows = materialize(deduplicated_df.withColumns(derived_columns))
        count, self._longest = self.rows.selectExpr(
            "count(*)", "nvl(max(length), 0)"
        ).first()

        is_integral = isinstance(
            self.rows.schema["embedding"].dataType.elementType, IntegralType
        )
        self.score_type = "long" if is_integral else "double"
        if self._longest > (2**31 - 1 if is_integral else 1e150):
            raise ValueError(f"Products of vectors {self._longest:.3g} long overflow.")
        # Use smaller blocks for small tables to maintain parallelism.
        target_size = max(
            _MIN_BLOCK_SIZE, math.ceil(count / get_shuffle_partitions(self.rows))
        )
        self._block = max(1, min(target_size, block_bytes // (8 * self._dimensions)))
        self._lanes = 4 * math.ceil((count + 1) / self._block)

    def any_score(self) -> Column:
        """Return a ``bands`` column with a single band covering every possible score."""
        bound = lit(2 * self._longest**2).cast(self.score_type)
        return array(struct((-bound).alias("low"), bound.alias("high")))

    def best(self, queries: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top ``limit`` rows per band as ``(query_id, band, vec_id, score, rank)``.

        ``queries`` is a subset of `rows` with a ``bands`` array of ``(low, high)`` score bounds.
        See `pruning.BandSearch` for eligibility and ranking rules.
        """
        label_partition = pmod("label", lit(self._lanes if same_label else 1))
        min_norm = try_divide(array_min("bands.low") * (1 - 1e-9), "length")
        probed_tier = explode(sequence(lit(0), self._shelf(min_norm)))
        probes = queries.withColumn("lane", label_partition).withColumn(
            "shelf", probed_tier
        )
        rows = self.rows.withColumns(
            {"lane": label_partition, "shelf": self._shelf(col("length"))}
        )
        num_blocks = ceil(F.count("*") / self._block)
        block_counts = materialize(
            probes.groupBy(*_NORM_TIER_KEY)
            .agg(num_blocks.alias("query_blocks"))
            .join(
                rows.groupBy(*_NORM_TIER_KEY).agg(num_blocks.alias("row_blocks")),
                _NORM_TIER_KEY,
            )
        )
        width = self._dimensions

        def search_block_pair(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
            searcher = BandSearch(
                _block(query_table, width),
                *_get_band_bounds(query_table["bands"]),
                limit,
                same_label,
            )
            searcher.scan(_block(row_table, width))
            return pa.table(searcher.results())

        query_df = _replicate_across_blocks(
            probes, block_counts, "query", "row"
        ).select(*_BLOCK_PAIR_KEY, *_VECTOR_COLUMNS, "bands")
        row_df = _replicate_across_blocks(rows, block_counts, "row", "query").select(
            *_BLOCK_PAIR_KEY, *_VECTOR_COLUMNS
        )
        cogrouped = query_df.groupBy(*_BLOCK_PAIR_KEY).cogroup(
            row_df.toDF(*row_df.columns).groupBy(*_BLOCK_PAIR_KEY)
        )
        schema = f"query_id long, band int, vec_id long, score {self.score_type}"
        matches = cogrouped.applyInArrow(search_block_pair, schema)
        order = [desc("score"), "vec_id"]
        return top_per_group(matches, ["query_id", "band"], order, "rank", limit)

    def _shelf(self, norm: Column) -> Column:
        """Return the tier for a norm; null or non-positive norms map to the last tier."""
        tier = floor(log(_NORM_TIER_RATIO, try_divide(lit(self._longest), norm)))
        return greatest(lit(0), least(tier, lit(_NUM_NORM_TIERS - 1)))


def _replicate_across_blocks(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row to one block on its side and replicate it for each block on the other side."""
    return (
        lookup(df, block_counts, _NORM_TIER_KEY, "inner")
        .withColumn(f"{side}_block", pmod(xxhash64("vec_id"), col(f"{side}_blocks")))
        .withColumn(
            f"{other_side}_block",
            expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
        )
    )


def _block(table: pa.Table, width: int) -> Block:
    ids = table["vec_id"].to_numpy()
    labels = table["label"].to_numpy()
    return Block(ids, labels, to_matrix(table["embedding"], width))


def _get_band_bounds(bands: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds by query and band, padding shorter lists with empty bands."""
    bands = bands.combine_chunks()
    counts = bands.value_lengths().to_numpy()
    flattened = bands.flatten()
    low, high = (flattened.field(name).to_numpy() for name in ("low", "high"))
    lows = np.ones((len(counts), counts.max(initial=1)), low.dtype)
    highs = np.zeros_like(lows)
    indices = (np.repeat(np.arange(len(counts)), counts), places(counts))
    lows[indices], highs[indices] = low, high
    return lows, highs
