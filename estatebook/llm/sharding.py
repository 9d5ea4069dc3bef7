"""Shard a corpus by proportional stratified interleaving, using only native Spark expressions.

The rows of each source are shuffled by a seeded hash and ranked. The row of rank ``r`` among ``n``
gets the fractional rank ``(r + phase) / n``, which spreads every source evenly from 0 to 1. When
sorted by fractional rank, any contiguous range has the same source proportions as the corpus, and
shards are equal-sized ranges. Each source has its own seeded phase, so that very small sources do
not cluster at the midpoint.

Both sort keys are uniform by construction, so they can be bucketed without sampling. A row's rank
is its rank within its bucket (the ``slice`` column) plus the row count of all preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from estatebook.llm.columns import get_shuffle_partitions
from estatebook.llm.ordering import (
    content_order,
    hash_bucket,
    choose_bucket_count,
    exclusive_running_sum,
)
from estatebook.sources.output import committing_writer
from estatebook.sources.scratch import materialize

_PHASES = 1 << 16


def interleave_shards(
    docs: DataFrame, num_shards: int, strata: Sequence[str] = ("source",), seed: int = 0
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. Every shard, and every range of slots, holds a roughly
    proportional share of each combination of the ``strata`` columns. The result is sorted by shard
    and slot. It depends only on the rows and the seed, not on input order or partitioning.
    ``docs`` is scanned twice, the first time only for ``doc_id`` and the strata.

    Null is a regular stratum value. Rows of one source with a duplicate or null ``doc_id`` each get
    their own slot, in different shards where possible. Text is passed through unchanged. With fewer
    rows than shards, some shards are empty. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_partitions = get_shuffle_partitions(docs)
    doc_hash = xxhash64(lit(seed), "doc_id")
    keyed_docs = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        to_json(array(*(col(name).cast("string") for name in strata))).alias("stratum"),
        doc_hash.alias("draw"),
        hash_bucket(doc_hash, choose_bucket_count(docs)).alias("slice"),
    )

    stratum_offsets = _compute_bucket_offsets(keyed_docs, ["stratum"])
    ranked = _with_rank(
        keyed_docs,
        stratum_offsets,
        ["stratum"],
        ["draw", content_order(keyed_docs, "row")],
    )
    interleaved = _with_fraction(
        ranked.withColumn("rank", _round_robin_rank(num_shards)), seed, num_partitions
    )
    interleaved = interleaved.select(
        "row", "stratum", "fraction", "slice"
    ).repartitionById(num_partitions, "slice")

    # Fractional ranks can be derived from the counts alone. This yields one offset row per task.
    exploded_rank = expr("explode(sequence(start, start + count - 1))")
    ranks = stratum_offsets.repartition(num_partitions, "stratum", "slice").withColumn(
        "rank", exploded_rank
    )
    global_offsets = _compute_bucket_offsets(
        _with_fraction(ranks, seed, num_partitions), []
    )
    globally_ranked = _with_rank(
        interleaved, broadcast(global_offsets), [], ["fraction", "stratum"]
    )

    shard = f"rank * {num_shards} DIV total"
    shard_start = f"(({shard}) * total + {num_shards - 1}) DIV {num_shards}"
    return globally_ranked.selectExpr(
        "row.*", f"int({shard}) AS shard", f"rank - {shard_start} AS slot"
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> DataFrame:
    """Write the output of `interleave_shards` to ``<folder>/shard=<number>`` and read it back.

    No additional shuffle is needed. Reading a shard's Parquet files in filename order yields its
    rows in slot order.
    """
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
    committing_writer(sorted_docs).parquet(folder, partitionBy="shard")
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(folder)


def _compute_bucket_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute the row ``count``, ``start`` offset and group ``total`` for each group and bucket."""
    start = exclusive_running_sum("count", group_cols, ["slice"]).alias("start")
    total = F.sum("count").over(Window.partitionBy(*group_cols)).alias("total")
    return materialize(
        df.groupBy(*group_cols, "slice").count().select("*", start, total)
    )


def _with_rank(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: list[str],
    order_by: list[Column | str],
) -> DataFrame:
    """Add the zero-based ``rank`` within each group. The window and the join share one shuffle."""
    keys = [*group_cols, "slice"]
    df = df.withColumn(
        "within", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return df.join(offsets, keys, "left").withColumn(
        "rank", col("start") + col("within") - 1
    )


def _round_robin_rank(num_groups: int) -> Column:
    """Re-rank rows by assigning them round-robin to groups, separating copies of a document."""
    group = f"rank % {num_groups}"
    group_start = (
        f"{group} * (total DIV {num_groups}) + least({group}, total % {num_groups})"
    )
    return expr(f"{group_start} + rank DIV {num_groups}")


def _with_fraction(ranked: DataFrame, seed: int, num_buckets: int) -> DataFrame:
    phase = pmod(xxhash64(lit(seed), "stratum"), lit(_PHASES)) / _PHASES
    fraction = (col("rank") + phase) / col("total")
    return ranked.withColumns(
        {"fraction": fraction, "slice": (fraction * num_buckets).cast("int")}
    )
