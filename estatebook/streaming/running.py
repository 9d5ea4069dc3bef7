"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from estatebook.operators.ranking import first_per_key, aggregate_by_key
from estatebook.sources.output import Output
from estatebook.sources.scratch import temporarily_stored
from estatebook.sources.tables import BatchTable

FILES_PER_BATCH = 1000


def run(writer: DataStreamWriter, out: Output, name: str, interval: str | None) -> None:
    """Process the available files and stop, or keep triggering at an interval like "1 minute".

    The checkpoint is stored in the output folder, so a run with the same output resumes where the
    last one stopped.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    checkpoint_location = f"{out.location}/{name}.progress"
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", checkpoint_location)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append(
    out: Output, name: str, stream: DataFrame, interval: str | None
) -> DataFrame:
    """Write the stream to an append-only table with `run` and return the table's contents."""
    table = BatchTable(out, name, stream.schema)
    run(stream.writeStream.foreachBatch(table.add), out, name, interval)
    return table.read()


def aggregate_stream(
    out: Output,
    name: str,
    partials: DataFrame,
    interval: str | None,
    key: Sequence[str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Merge a stream of partial aggregates into a table by ``key`` and return its contents.

    Each micro-batch is aggregated on its own and written to the table, which merges it with earlier
    batches on read or compaction. Late rows are therefore never dropped, the checkpoint holds no
    aggregation state, and the cost of a batch does not grow with the history.
    """
    table = BatchTable(out, name, partials.schema, key, fold=aggregations)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(aggregate_by_key(batch_df, key, aggregations), batch_id)

    run(partials.writeStream.foreachBatch(write_batch), out, name, interval)
    return table.read()


def aggregate_deduplicated_stream(
    out: Output,
    name: str,
    partials: DataFrame,
    interval: str | None,
    key: Sequence[str],
    aggregations: Mapping[str, str],
    dedup_key: Sequence[str],
) -> DataFrame:
    """Like `aggregate_stream`, but aggregate only the first row to arrive for each ``dedup_key``.

    Seen keys are stored in the table ``<name>_counted``, not in streaming state. The first column
    of ``dedup_key`` should be a time window, and none of its columns may be null. A batch then
    reads only the windows it has rows for, so duplicates are detected however late they arrive.
    """
    table = BatchTable(
        out, name, partials.select(*key, *aggregations).schema, key, fold=aggregations
    )
    seen_keys_table = BatchTable(
        out, f"{name}_counted", partials.select(*dedup_key).schema, dedup_key
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily_stored(
            first_per_key(batch_df, dedup_key, batch_df.columns)
        ) as deduplicated_df:
            seen_keys = seen_keys_table.read(
                matching=deduplicated_df.select(*dedup_key)
            )
            with cached(
                deduplicated_df.join(seen_keys, list(dedup_key), "left_anti")
            ) as new_rows:
                # Write keys last, or a retry between the writes would drop its rows as duplicates.
                table.add(aggregate_by_key(new_rows, key, aggregations), batch_id)
                seen_keys_table.add(new_rows, batch_id)

    run(partials.writeStream.foreachBatch(write_batch), out, name, interval)
    return table.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch while it is written to several tables; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
