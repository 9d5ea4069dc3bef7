"""Column expressions and DataFrame helpers shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, make_valid_utf8


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    The struct is evaluated once per row: a later filter on one of its fields is not pushed down
    below the generator, where it would re-evaluate the struct.
    """
    fields = inline(array(struct_col))
    field_names = df.select(fields).columns
    replaced_cols = [df[name] for name in df.columns if name.lower() in field_names]
    return df.select("*", fields).drop(*replaced_cols)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
