"""Flatten nested columns and serialize rows as nested JSON documents."""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    left,
    length,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from estatebook.functions import json
from estatebook.operators.joins import lookup

logger = logging.getLogger(__name__)

# Documents with more entries than this may be split across tasks.
SLICE_ENTRIES = 10_000


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten structs into one column per leaf field, named by path; arrays and maps stay intact.

    On a name collision, the later field replaces the earlier one and a warning names both. This is
    a single projection, so unused leaf fields are still pruned from the scan.
    """
    columns: dict[str, str] = {}
    for path in _iter_leaf_paths(df.schema, ()):
        name = separator.join(path)
        field = ".".join("`" + segment.replace("`", "``") + "`" for segment in path)
        if name in columns:
            logger.warning(
                "Column name clash on %s: %s replaces %s", name, field, columns[name]
            )
        columns[name] = field
    return df.select([col(field).alias(name) for name, field in columns.items()])


def to_json_fragments(
    df: DataFrame,
    key: str,
    document: Column,
    entry: Column,
    slice_entries: int = SLICE_ENTRIES,
) -> DataFrame:
    """Return a column of text fragments that form one JSON line per key when written in order.

    ``document`` is a struct that is constant per key and whose last leaf field is an empty array.
    That array is filled with the rows' distinct entries in ascending order; an entry may be null if
    it is the only one for its key. The array is never built in memory. Instead, rows are range
    partitioned and sorted, so a large document can span several similarly sized partitions, with
    each task writing one slice of its line.

    The ``schema`` of the complete documents is stored in the column's metadata.
    """
    entries = df.select(key, document.alias("document"), entry.alias("entry"))
    agg_exprs = "min(entry) AS first", "max(entry) AS last", "count(*) AS size"
    with_stats = lookup(entries, entries.groupBy(key).agg(*map(expr, agg_exprs)), key)
    partitioned = with_stats.repartitionByRange(
        key, expr(f"IF(size > {slice_entries}, entry, NULL)")
    )

    document_json = json.dump(col("document"))
    suffix = substring_index(document_json, "[", -1)
    prefix = left(document_json, length(document_json) - length(suffix))
    fragment = concat_ws(
        "",
        when(expr("entry <=> first"), prefix).otherwise(","),
        json.dump(col("entry")),
        when(expr("entry <=> last"), concat(suffix, lit("\n"))),
    )
    schema = _with_trailing_array(
        entries.schema["document"].dataType, entries.schema["entry"].dataType
    )
    output_col = fragment.alias("piece", metadata={"schema": schema.json()})
    return partitioned.sortWithinPartitions(key, "entry").select(output_col)


def reassemble_documents(lines: DataFrame) -> DataFrame:
    """Reassemble the ``(part, value)`` lines of fragment files into one ``value`` per document.

    Each fragment is written with a trailing space, so a line ending in a space continues in the
    next part file. A line starting with a comma continues the previous part file. Only these
    partial lines are shuffled.
    """
    lines = lines.filter("trim(value) != ''").withColumn(
        "continues", expr("value LIKE ',%'")
    )
    is_slice = col("continues") | col("value").endswith(" ")
    slices = lines.filter(is_slice)
    join_keys = ["part", "continues"]
    # Each part file has at most two slices, so this single-partition window stays small.
    window = Window.partitionBy(lit(0)).orderBy("part", desc("continues"))
    doc_ids = slices.select(
        *join_keys, count_if(~col("continues")).over(window).alias("owner")
    )
    concatenated = array_join(
        sort_array(collect_list(struct("part", "value")))["value"], ""
    )
    reassembled = (
        slices.join(doc_ids, join_keys)
        .groupBy("owner")
        .agg(concatenated.alias("value"))
    )
    return lines.filter(~is_slice).select("value").union(reassembled.select("value"))


def _with_trailing_array(document_type: DataType, entry_type: DataType) -> DataType:
    """Return ``document_type`` with its last leaf field typed as an array of ``entry_type``."""
    if not isinstance(document_type, StructType):
        return ArrayType(entry_type)
    *leading, last = document_type
    return StructType(
        [
            *leading,
            StructField(last.name, _with_trailing_array(last.dataType, entry_type)),
        ]
    )


def _iter_leaf_paths(
    schema: StructType, prefix: tuple[str, ...]
) -> Iterator[tuple[str, ...]]:
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)
