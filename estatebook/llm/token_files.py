"""Read and write a corpus as binary token files. See `planes` for the file format."""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from estatebook.llm.columns import get_shuffle_partitions, sanitize_text
from estatebook.llm.ordering import (
    sample_range_boundaries,
    range_index,
    exclusive_running_sum,
)
from estatebook.llm.planes import PlaneReader, PlaneWriter
from estatebook.llm.tokenizing import Encoder
from estatebook.llm.words import offsets, chunk_by_length
from estatebook.sources import files, filesystem
from estatebook.sources.output import committing_writer

_MANIFEST_SCHEMA = (
    "number long, file string, n_documents long, n_tokens long, start long"
)
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | PathLike,
    end_id: int,
    by_word: bool = False,
    file_count: int | None = None,
    chunk_ids: int = 1 << 16,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Each task writes one ``doc_id`` range to ``folder``, which must not exist yet. ``file_count``
    defaults to the number of shuffle partitions. Once all files are complete, the table
    ``<folder>/manifest`` is written and returned. It lists the files in order, with each file's
    ``start`` offset in the global token stream. ``tokenizer_file`` only needs to exist on the
    driver. See `tokenizing.Encoder` for ``by_word``.

    A null or empty text produces only ``end_id``. Null document ids sort first, and rows with
    duplicate ids are all written, ordered by text. Long texts are never truncated and may span many
    chunks of one file. Other columns are ignored. Empty input produces no token files.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_location(spark, folder)
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(
        end_id, *Encoder(tokenizer_json, by_word).tokenizer.get_vocab().values()
    )
    new_writer = partial(
        PlaneWriter, id_bytes=(max_id.bit_length() + 7) // 8, chunk_ids=chunk_ids
    )
    tokenizer = spark.sparkContext.broadcast({"arguments": (tokenizer_json, by_word)})

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    boundaries = sample_range_boundaries(
        texts, file_count or get_shuffle_partitions(docs)
    )
    # Partition contents and order are deterministic, so a task retry writes an identical file.
    manifest = (
        texts.repartitionById(
            len(boundaries) + 1, range_index(col("doc_id"), boundaries)
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_file, folder, tokenizer, end_id, new_writer),
            "number long, file string, n_documents long, n_tokens long",
        )
        .withColumn("start", exclusive_running_sum("n_tokens", [], ["number"]))
    )
    committing_writer(manifest).parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` rows, with ``ids`` packed as little-endian uint32."""
    folder = filesystem.qualify_location(spark, folder)
    manifest = _read_manifest(spark, folder)
    entries = manifest.repartitionById(
        max(manifest.count(), 1), col("number").cast("int")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return entries.mapInArrow(partial(_read_files, folder), schema)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _get_encoder(tokenizer: Broadcast) -> Encoder:
    """Get or create this Python worker's encoder, so its word cache is reused across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(*tokenizer.value["arguments"])
    return tokenizer.value["encoder"]


def _write_file(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    new_writer: partial[PlaneWriter],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"part-{partition_id:06d}.tokens"
    with files.create(f"{folder}/{filename}") as stream:
        writer = new_writer(stream)
        for batch in chain([first_batch], batches):
            doc_ids = batch["doc_id"]
            for encoded in _get_encoder(tokenizer).encode(batch["text"]):
                lengths = encoded.value_lengths().to_numpy()
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(lengths), end_id
                )
                writer.add(doc_ids[: len(encoded)], lengths + 1, token_ids)
                doc_ids = doc_ids[len(encoded) :]
        lengths = writer.finish()["n_tokens"].to_numpy()
    entry = {
        "number": partition_id,
        "file": filename,
        "n_documents": len(lengths),
        "n_tokens": lengths.sum(),
    }
    yield pa.RecordBatch.from_pylist([entry])


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = files.locate(f"{folder}/{entry['file']}")
        with fs.open_input_file(path) as file:
            yield from _documents(PlaneReader(file), entry["start"])


def _documents(reader: PlaneReader, file_start: int) -> Iterator[pa.RecordBatch]:
    doc_ids = reader.documents["doc_id"].combine_chunks()
    lengths = reader.documents["n_tokens"].to_numpy()
    starts = offsets(lengths)
    for doc_slice in chunk_by_length(lengths, _IDS_PER_BATCH):
        token_ids = reader.read(
            int(starts[doc_slice.start]), int(lengths[doc_slice].sum())
        )
        packed_ids = pa.array(
            [
                part.tobytes()
                for part in np.split(token_ids, np.cumsum(lengths[doc_slice])[:-1])
            ]
        )
        columns = [
            doc_ids[doc_slice],
            file_start + starts[doc_slice],
            lengths[doc_slice],
            packed_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
