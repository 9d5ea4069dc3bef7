"""Skew-resistant ranking and ordering that never shuffles an entire group into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from estatebook.sources.scratch import materialize

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark applies the limit both before and after the shuffle. Each task emits at most one row per
    key, so hot keys and duplicates are reduced on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per key, with a column for each named SQL aggregate expression."""
    return df.groupBy(*keys).agg(
        *(expr(sql).alias(name) for name, sql in agg_exprs.items())
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in ``output_col``."""
    # Below this threshold Spark applies the limit before the shuffle, as in `first_per_key`.
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit < threshold:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked = with_row_number(df, keys, order_by, output_col)
    return ranked.filter(col(output_col) <= limit)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number the rows of each group. Requires a total ordering and non-null ``keys``.

    Rows are range-partitioned into similarly sized partitions, so a large group spans many of
    them. A row's number is its position within its group and partition, plus the group's row count
    in earlier partitions.
    """
    partitioned = _range_partition(df, keys, order_by)
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        partitioned.groupBy("_slice", *keys)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select("_slice", *keys, (running_count - col("_last")).alias("_shift"))
    )
    row_number = (col("_place") + col("_shift") + (start - 1)).cast("int")
    with_offsets = partitioned.join(offsets, ["_slice", *keys], "left")
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each probe row from the latest preceding event in its group, or null.

    Both inputs are range-partitioned together, and ``order_by`` must break ties between events and
    probes. A probe with no preceding event in its partition uses the last event of an earlier one.
    """
    df = probes.withColumn("_is_probe", lit(True)).unionByName(
        events, allowMissingColumns=True
    )
    partitioned = _range_partition(df, keys, order_by)
    latest = max_by(value_col, when(isnull("_is_probe"), col("_place")))
    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = partitioned.groupBy("_slice", *keys).agg(latest.alias("_carried"))
    carryover = carryover.withColumn("_carried", last("_carried", True).over(preceding))
    filled = last(value_col, True).over(
        Window.partitionBy("_slice", *keys).orderBy("_place")
    )
    return (
        partitioned.withColumn(value_col, filled)
        .filter("_is_probe")
        .join(carryover, ["_slice", *keys], "left")
        .select(*probes.columns, coalesce(value_col, "_carried").alias(value_col))
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add the prior row's ``columns`` as a ``previous`` struct, dropping each group's first row."""
    ranked = with_row_number(df, keys, order_by, "_number")
    lagged = ranked.select(
        *keys, (col("_number") + 1).alias("_number"), struct(*columns).alias("previous")
    )
    return ranked.join(lagged, [*keys, "_number"]).drop("_number")


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition and sort, then materialize so the sampled boundaries are stable on reuse."""
    return materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
