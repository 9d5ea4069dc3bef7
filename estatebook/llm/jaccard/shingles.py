"""Build the sets of shingles (word n-grams) used to compare documents."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from estatebook.llm.words import (
    NON_BLANKS,
    HashedWords,
    splitmix64,
    offsets,
    chunk_texts,
    find_run_starts,
)

_SAMPLING = 256
_HOT_SAMPLES = 8
_MAX_HOT_SHINGLES = 1 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and their text indices.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = HashedWords(texts, NON_BLANKS)
    text_indices = words.owners()
    is_complete = words.places >= (np.minimum(words.counts, width) - 1)[text_indices]
    keys = words.ngrams(width)[is_complete]
    text_indices = text_indices[is_complete]
    for start, end in pairwise([*find_run_starts(text_indices).tolist(), len(keys)]):
        keys[start:end].sort()
    distinct_indices = find_run_starts(text_indices, keys)
    return keys[distinct_indices], text_indices[distinct_indices]


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set's ``size``, ``digest`` and ``sample`` per ``(doc_id, text)`` row."""
    schema = "doc_id long, size long, digest binary, sample array<long>"
    return texts.mapInArrow(partial(_summarize_batches, width), schema)


def find_hot_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return up to a million shingles found in thousands of documents, with estimated frequencies.

    The list is only used to mitigate skew across tasks and does not affect the join results.
    """
    sample_counts = (
        described.select(explode("sample").alias("key")).groupBy("key").count()
    )
    hot_shingles = sample_counts.filter(col("count") >= _HOT_SAMPLES).orderBy(
        desc("count"), "key"
    )
    keys, counts = (
        column.to_numpy()
        for column in hot_shingles.limit(_MAX_HOT_SHINGLES).toArrow().columns
    )
    return keys.view(np.uint64), counts * _SAMPLING


def _summarize_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_texts(batch["text"])
    ):
        keys, text_indices = compute_shingle_sets(chunk["text"], width)
        sizes = np.bincount(text_indices, minlength=len(chunk))
        sets = (keys[start:end] for start, end in pairwise(offsets(sizes)))
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets]
        salts = splitmix64(chunk["doc_id"].fill_null(0).to_numpy())
        sample_indices = np.flatnonzero(
            (keys + salts[text_indices]) & np.uint64(_SAMPLING - 1) == 0
        )
        sample = pa.ListArray.from_arrays(
            np.searchsorted(sample_indices, offsets(sizes)),
            keys[sample_indices].view(np.int64),
        )
        columns = [chunk["doc_id"], sizes, pa.array(digests, pa.binary()), sample]
        yield pa.record_batch(columns, ["doc_id", "size", "digest", "sample"])
