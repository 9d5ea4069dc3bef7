"""Read corpus tables and assign documents to folds for train/evaluation splits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from estatebook.sources import filesystem


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<source>/<table>.parquet``.

    ``documents``   doc_id, text, lang, source
    ``labels``      doc_id, toxic (0 or 1), for a subset of the documents
    ``benchmark``   item_id, text (the evaluation set)
    ``pages``       page_id, url, html
    ``embeddings``  vec_id, embedding (a numeric array), label
    """
    return spark.read.parquet(_location(source, table))


def get_table_size_bytes(spark: SparkSession, source: str, table: str) -> int:
    """Return the table's size on disk in bytes."""
    return filesystem.total_bytes(spark, _location(source, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _location(source: str, table: str) -> str:
    return f"{str(source).rstrip('/')}/{table}.parquet"
