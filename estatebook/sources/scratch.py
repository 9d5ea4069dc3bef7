"""Materialize intermediate results in shared storage so they survive executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from estatebook.sources import filesystem

_scratch_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, filesystem.UniqueFolder] = (
    WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session can do without that setting. It then uses the folder that the environment
    variable ``ESTATEBOOK_LOCAL_DIR`` names, or else its SQL warehouse.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = checkpoint_dir or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    local_dir = os.environ.get("ESTATEBOOK_LOCAL_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return local_dir.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to temporary Parquet files and return a DataFrame that reads them.

    The files are kept until `release` is called or the application ends. This truncates the
    lineage like a checkpoint, but readers still get column pruning, filter pushdown and accurate
    size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = filesystem.UniqueFolder(spark, get_scratch_folder(spark))
    rows.write.parquet(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.location)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if table in _table_folders:
            _table_folders.pop(table).remove()


def replace_materialized(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then release the ``table`` they were derived from."""
    materialized_df = materialize(rows)
    release(table)
    return materialized_df


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows and release them on exit, so long-running streams do not leak files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def has_matching_row(stored: DataFrame, condition: str) -> bool:
    """Return whether any row matches the SQL condition.

    For a materialized table, file statistics are often enough to answer this.
    """
    return not stored.filter(condition).isEmpty()


def get_scratch_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint folder. It is deleted on exit."""
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _scratch_folders:
        folder = f"{checkpoint_dir}/estatebook-scratch-{uuid.uuid4().hex}"
        filesystem.make_temporary_folder(spark, folder)
        _scratch_folders[checkpoint_dir] = folder
    return _scratch_folders[checkpoint_dir]
