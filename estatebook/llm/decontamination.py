"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are tokenized into words, with ASCII letters lowercased. All word n-grams of every question
and answer are compiled into one `automaton`, so each document is scanned once regardless of the
number of items. Matches are mapped back to offsets in the original text.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    explode,
    lit,
    regexp_count,
)
from pyspark.sql.pandas.types import from_arrow_type

from estatebook.llm.automaton import Automaton
from estatebook.llm.columns import with_struct_fields
from estatebook.llm.mapped import open_shared, share
from estatebook.llm.words import (
    ALPHANUMERICS,
    SPACE,
    HashedWords,
    offsets,
    chunk_texts,
    to_utf8_bytes,
)
from estatebook.sources.scratch import temporarily_stored

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SCAN_BATCH_BYTES = 2 << 20
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "n_words", "start", "end")}
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_automaton_bytes: int = 2 << 30,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items``, keyed by ``item_id``.

    Each of an item's ``fields``, such as its question and answer, contributes all its n-grams of
    ``window`` words, or its full text if shorter. A document word is matched if it falls within
    any occurrence of one of these patterns. Adds the following columns:

    ``n_words``, ``n_hit``  total and matched word counts
    ``item_ids``            sorted IDs of the matched items, as strings
    ``spans``               each run of matched words: ``first_word``, ``n_words``, and ``start``
                            and ``end`` as zero-based code point offsets in the original text
    ``contaminated``        whether at least one word, and at least ``min_percent`` of words, match

    The automaton takes up to 170 bytes per benchmark word and is shared by the Python workers on
    each machine. Its size is estimated first; exceeding ``max_automaton_bytes`` raises ValueError.

    Documents and items with null text or no words never match. Long texts are not truncated. An
    item with a null ID matches words but is omitted from ``item_ids``. Duplicate items count once,
    and duplicate documents get the same result. Documents are not shuffled, and empty input gives
    empty output.
    """
    texts = explode(array(*fields)).alias("text")
    passages = items.select(col("item_id").cast("string"), texts).dropna(subset="text")
    with temporarily_stored(passages.distinct()) as distinct_passages:
        address = _build_shared_automaton(
            distinct_passages, window, max_automaton_bytes
        )

    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrays = open_shared(address)
        automaton = Automaton.from_arrays(arrays)
        item_ids = arrays["item_ids"]
        for batch in batches:
            chunks = (
                batch[chunk_slice]
                for chunk_slice in chunk_texts(batch, _SCAN_BATCH_BYTES)
            )
            yield pa.concat_arrays(
                [_scan(automaton, item_ids, chunk) for chunk in chunks]
            )

    docs = with_struct_fields(docs, scan("text"))
    num_matched = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return docs.withColumn("n_hit", num_matched).withColumn(
        "contaminated", is_contaminated
    )


def _build_shared_automaton(passages: DataFrame, window: int, max_bytes: int) -> str:
    """Build an automaton from materialized ``(item_id, text)`` rows and `share` it with the IDs."""
    num_words = (
        passages.select(F.sum(regexp_count("text", lit(_WORD_PATTERN)) + 1)).first()[0]
        or 0
    )
    if (required_bytes := num_words * Automaton.bytes_per_word(window)) > max_bytes:
        raise ValueError(
            f"The benchmark needs max_automaton_bytes of {required_bytes}, on every machine."
        )
    item_ids, texts = (column.combine_chunks() for column in passages.toArrow().columns)
    arrays = Automaton.of(texts, window).to_arrays() | {"item_ids": item_ids}
    return share(passages.sparkSession, arrays)


def _scan(automaton: Automaton, item_ids: pa.Array, texts: pa.Array) -> pa.Array:
    """Return the match result for each text. ``item_ids`` maps passage indices to item IDs."""
    words = HashedWords(texts, ALPHANUMERICS)
    results = [
        {"n_words": count, "item_ids": [], "spans": []}
        for count in words.counts.tolist()
    ]
    match_ends, states = automaton.scan(words)
    boundaries = match_ends.searchsorted(offsets(words.counts))
    for text_idx in np.flatnonzero(np.diff(boundaries)):
        match_slice = slice(*boundaries[text_idx : text_idx + 2])
        size = words.counts[text_idx] + 1
        stops = words.places[match_ends[match_slice]] + 1
        start_counts = np.bincount(
            stops - automaton.lengths(states[match_slice]), minlength=size
        )
        is_matched = (start_counts - np.bincount(stops, minlength=size)).cumsum() > 0
        matched_ids = (
            item_ids.take(automaton.passages(states[match_slice])).drop_null().unique()
        )
        results[text_idx]["item_ids"] = sorted(matched_ids.to_pylist())
        results[text_idx]["spans"] = _find_match_spans(
            *to_utf8_bytes(texts[text_idx : text_idx + 1]), is_matched
        )
    return pa.array(results, _MATCH_RESULT_TYPE)


def _find_match_spans(text: bytes, is_matched: np.ndarray) -> list[dict]:
    """Return each run of matched words with its offsets in the original text."""
    byte_starts, byte_stops = _find_true_runs(
        np.frombuffer(text.translate(ALPHANUMERICS), np.uint8) != SPACE
    )
    # Every byte except a UTF-8 continuation byte (10xxxxxx) starts a code point.
    char_offsets = offsets(np.frombuffer(text, np.uint8) >> 6 != 0b10)
    starts, stops = _find_true_runs(is_matched)
    spans = zip(
        starts,
        stops - starts,
        char_offsets[byte_starts[starts]],
        char_offsets[byte_stops[stops - 1]],
    )
    return [dict(zip(_SPAN_TYPE.names, span)) for span in spans]


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and stop (exclusive) indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]
