"""Global ordering helpers that bucket a corpus so that no single task processes all of it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    shiftright,
    to_json,
    when,
    xxhash64,
)

from estatebook.llm.columns import get_shuffle_partitions, sanitize_text

_BUCKETS_PER_TASK = 8
_SAMPLES_PER_RANGE = 64


def choose_bucket_count(df: DataFrame) -> int:
    """Return a power of two that gives each shuffle task several buckets, to reduce skew."""
    return 1 << (_BUCKETS_PER_TASK * get_shuffle_partitions(df) - 1).bit_length()


def hash_bucket(hash_col: Column | str, num_buckets: int) -> Column:
    """Map a 64-bit hash to a bucket. Buckets are uniformly distributed and preserve hash order."""
    return shiftright(hash_col, 65 - num_buckets.bit_length())


def content_order(df: DataFrame, struct_col: str) -> Column:
    """Return a sort key over all struct fields, so task retries break ties deterministically."""
    dtype = df.schema[struct_col].dataType.simpleString()
    return (
        to_json(struct_col)
        if "map<" in dtype or "variant" in dtype
        else col(struct_col)
    )


def exclusive_running_sum(
    value_col: str, group_cols: list[str], order_by: list[Column | str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of the group, excluding the current row."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def sample_range_boundaries(docs: DataFrame, num_ranges: int) -> list[int]:
    """Return sorted document ids that split the corpus into at most ``num_ranges`` balanced ranges.

    Boundaries are estimated from a deterministic sample of 64 ids per range. Unlike
    ``repartitionByRange``, which samples whole rows, this does not read the text.
    """
    ids = docs.select("doc_id").dropna().orderBy(xxhash64("doc_id"))
    sample = sorted(
        ids.limit(num_ranges * _SAMPLES_PER_RANGE).toArrow()["doc_id"].to_pylist()
    )
    return sorted(
        {sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample}
    )


def range_index(value: Column, boundaries: list[int]) -> Column:
    """Count the sorted boundaries at or below ``value`` by binary search. Null maps to 0."""
    bounds = from_json(lit(str(boundaries)), "array<long>")
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return index + when(get(bounds, index + step - 1) <= value, step).otherwise(0)

    return aggregate(lit(steps), lit(0), advance)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, next_text)`` by ascending id, wrapping around from last to first.

    Documents are range-partitioned by id in one shuffle. The first document of each range is also
    copied to the end of the previous range as an overlap row, flagged by ``guest``. Ties are broken
    by text, and null ids sort first.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    min_id = texts.select(F.min("doc_id")).first()[0]
    boundaries = [
        bound
        for bound in sample_range_boundaries(texts, get_shuffle_partitions(docs))
        if bound > min_id
    ]
    num_ranges = len(boundaries) + 1
    doc_id = col("doc_id")

    is_range_start = doc_id.eqNullSafe(min_id) | doc_id.isin(boundaries)
    overlap_flag = explode(when(is_range_start, lit([0, 1])).otherwise(lit([0])))
    with_ranges = texts.withColumn("guest", overlap_flag).withColumn(
        "range", pmod(range_index(doc_id, boundaries) - col("guest"), lit(num_ranges))
    )
    next_text = lead("text").over(
        Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    )
    paired = with_ranges.repartitionById(num_ranges, "range").withColumn(
        "next_text", next_text
    )
    return paired.filter("guest = 0").drop("guest", "range")
