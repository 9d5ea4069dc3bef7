"""Streaming jobs for item definitions: an incremental backup and a partitioned landing table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from estatebook.definitions import unpack
from estatebook.definitions.fetches import BUCKET_COLUMN, get_workspace_bucket
from estatebook.operators.ranking import last_per_key
from estatebook.sources.estate import Estate
from estatebook.sources.output import Output
from estatebook.sources.tables import BatchTable
from estatebook.streaming.running import FILES_PER_BATCH, cached, run


def _keep_fingerprint_and_bytes(path: Column, content: Column) -> list[Column]:
    return unpack.keep_fingerprint(path, content) + unpack.keep_bytes(path, content)


def _get_rejected_files(fetches: DataFrame) -> DataFrame:
    files = fetches.select("item_id", "fetched_at", inline("files"))
    return files.filter(col("verdict").isin(*unpack.REJECTED_VERDICTS)).select(
        "item_id", "fetched_at", "file_no", "file_path", "verdict"
    )


def stream_definition_store(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Keep an incremental backup of every item's current definition files as fetches arrive.

    Upserts into ``definition_store`` and ``refused_files``. An item's decoded files are stored in
    a single row, so a newer fetch replaces them atomically and an older one has no effect.
    """
    out = Output(spark, output)
    raw_fetches = Estate(spark, source).stream("item_definitions", files_per_batch)
    fetches = unpack.validate_fetches(raw_fetches, _keep_fingerprint_and_bytes)
    definitions_table = BatchTable(
        out, "definition_store", fetches.schema, ["item_id"], ["fetched_at"]
    )
    quarantine_table = BatchTable(
        out,
        "refused_files",
        _get_rejected_files(fetches).schema,
        ["item_id", "fetched_at", "file_no"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.add(_get_rejected_files(batch_df).distinct(), batch_id)
            latest_fetches = last_per_key(batch_df, ["item_id"], ["fetched_at"])
            definitions_table.add(
                latest_fetches.withColumn("files", unpack.written("files")), batch_id
            )

    run(
        fetches.writeStream.foreachBatch(write_batch), out, "definition_store", interval
    )
    files = definitions_table.read().select(
        "item_id", "workspace_id", "fetched_at", inline("files")
    )
    return files.select(
        "item_id", "file_path", "workspace_id", "fetched_at", "size_bytes", "sha256"
    )


def stream_definition_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buckets: int = 64,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Write incoming fetches partitioned by workspace bucket, so jobs can prune partitions.

    Appends each fetch once to ``item_definitions.parquet``, which makes ``output`` a source for the
    other jobs, and returns the fetch count per workspace. Choose ``buckets`` so that each bucket is
    cheap to read; the number can be increased later. A large workspace is written by many tasks.
    """
    out = Output(spark, output)
    raw_fetches = Estate(spark, source).stream("item_definitions", files_per_batch)
    writer = (
        raw_fetches.withColumn(
            BUCKET_COLUMN, get_workspace_bucket("workspace_id", buckets)
        )
        .repartitionByRange(BUCKET_COLUMN, "workspace_id", "item_id")
        .writeStream.format("parquet")
        .partitionBy(BUCKET_COLUMN)
        .option("path", f"{out.location}/item_definitions.parquet")
    )
    run(writer, out, "item_definitions", interval)
    landed_fetches = Estate(spark, out.location).item_definitions
    return landed_fetches.groupBy("workspace_id").agg(count("*").alias("fetches"))
