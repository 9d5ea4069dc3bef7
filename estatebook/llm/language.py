"""Language identification using bit-sliced Bloom filters of byte 4-grams, one per language.

All filters have the same size and hash functions, so slot ``i`` of every filter is stored in one
bitmask. ANDing an n-gram's slots gives every language that contains it. Hits are counted per
language over the text, the expected false positives are subtracted, and the language with the
highest count is predicted.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    shiftright,
)

from estatebook.llm.columns import sanitize_text, with_struct_fields
from estatebook.llm.words import (
    LETTERS,
    chunk_texts,
    sliding_byte_windows,
    to_utf8_bytes,
)
from estatebook.operators.joins import lookup
from estatebook.sources.scratch import materialize

UNDETERMINED = "und"

_GRAM_BYTES = 4
_BLANK_NGRAM = int.from_bytes(b" " * _GRAM_BYTES)
_COUNT_CHUNK_BYTES = 4 << 20
# Odd multipliers below 2**31, one per multiply-shift hash function.
_HASH_MULTIPLIERS = (0x61C88647, 0x27D4EB2F, 0x165667B1)
# Exclude an n-gram from a language if it is at least this many times as frequent in another.
_BORROWED_NGRAM_RATIO = 4
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: ``languages`` in descending order of training text size, one row
    of ``masks`` per eight languages, and each filter's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``(lang_pred, score)`` for each text. Texts must be non-null."""
        votes = np.concatenate(
            [self.votes(texts[chunk]) for chunk in chunk_texts(texts)]
        )
        # Append a zero-vote "undetermined" column; argmax picks it only if there are no languages.
        votes = np.pad(votes, ((0, 0), (0, 1)))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_indices = np.where(has_letter, votes.argmax(axis=1), len(self.languages))
        score = has_letter * votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([predictions, score], ["lang_pred", "score"])

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of matching n-grams per text and language, clipped at 0."""
        ngrams, text_indices = _extract_ngrams(texts)
        shift = np.uint32(33 - self.masks.shape[1].bit_length())
        slots = [
            (ngrams * np.uint32(multiplier)) >> shift
            for multiplier in _HASH_MULTIPLIERS
        ]
        hits = np.zeros((len(texts), len(self.masks), 8))
        for row, masks in enumerate(self.masks):
            match_masks = reduce(np.bitwise_and, (masks.take(slot) for slot in slots))
            mask_counts = np.bincount(
                text_indices * 256 + match_masks, minlength=256 * len(texts)
            )
            hits[:, row] = mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
        hits = hits.reshape(len(texts), 8 * len(self.masks))[:, : len(self.languages)]
        expected_false_hits = (
            np.bincount(text_indices, minlength=len(texts))[:, None]
            * self.false_positives
        )
        return np.maximum(hits - expected_false_hits, 0) / np.maximum(
            1 - self.false_positives, 1e-9
        )


def fit_language_filters(
    examples: DataFrame,
    slot_bits: int = 20,
    min_frequency: float = 1e-6,
    max_bytes: int = 1 << 27,
) -> LanguageFilters:
    """Fit the filters on ``(text, lang)`` examples, ignoring rows where either is null.

    Each filter holds the n-grams whose relative frequency in its language is at least
    ``min_frequency``, except those much more frequent in another language. Each has
    ``2 ** slot_bits`` bits, regardless of corpus size. Raises ``ValueError`` if the filters exceed
    ``max_bytes``; the defaults allow 1024 languages.
    """
    labelled = examples.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, uses long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    max_bits = 8 * max_bytes
    totals = (
        totals.orderBy(desc("total"), "lang")
        .limit((max_bits >> slot_bits) + 1)
        .toArrow()
    )
    languages = totals["lang"].to_pylist()
    if len(languages) << slot_bits > max_bits:
        raise ValueError("So many languages need fewer slot_bits or more max_bytes.")
    indexed_totals = totals.append_column(
        "number", pa.array(range(len(languages)), pa.int32())
    )

    frequencies = counts.join(
        broadcast(examples.sparkSession.createDataFrame(indexed_totals)), "lang"
    )
    frequencies = frequencies.selectExpr("number", "gram", "uses / total AS share")
    frequencies = frequencies.filter(col("share") >= min_frequency)
    max_frequencies = frequencies.groupBy("gram").agg(F.max("share").alias("highest"))
    selected_ngrams = lookup(frequencies, max_frequencies, "gram").filter(
        f"share * {_BORROWED_NGRAM_RATIO} > highest"
    )
    slots = [
        shiftright(col("gram") * multiplier % 2**32, 32 - slot_bits)
        for multiplier in _HASH_MULTIPLIERS
    ]
    bitset_words = (
        selected_ngrams.select("number", explode(array(*slots)).alias("slot"))
        .groupBy("number", expr("int(slot DIV 64)"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
    )

    lang_indices, word_indices, bits = (
        column.to_numpy() for column in bitset_words.toArrow().columns
    )
    filters = np.zeros((len(languages), 2**slot_bits // 64), "<i8")
    filters[lang_indices, word_indices] = bits
    return _build_bit_sliced_filters(languages, filters)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the predicted language's vote share over the whole text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the filters
    contain no languages. Ties, including texts with no known n-grams, go to the language with the
    most training text. The result depends only on the text, so duplicate rows get the same result
    and no shuffle is needed. Empty input produces empty output.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return LanguageFilters(*broadcast_filters.value).identify(texts)

    return with_struct_fields(docs, identify(sanitize_text()))


def _build_bit_sliced_filters(
    languages: list[str], filters: np.ndarray
) -> LanguageFilters:
    masks = np.zeros(((len(languages) + 7) // 8, 64 * filters.shape[1]), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_index, packed in enumerate(filters):
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        masks[lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios ** len(_HASH_MULTIPLIERS))


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the lowercased texts and the index of each n-gram's source text."""
    encoded = to_utf8_bytes(pc.utf8_lower(texts))
    separator = b" " * (_GRAM_BYTES - 1)
    ngrams = sliding_byte_windows(
        separator.join([b"", *encoded, b""]).translate(LETTERS), _GRAM_BYTES
    ).copy()
    text_indices = np.repeat(
        np.arange(len(encoded)), [len(text) + len(separator) for text in encoded]
    )
    has_letter = ngrams != _BLANK_NGRAM
    return ngrams[has_letter], text_indices[has_letter]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_texts(texts, _COUNT_CHUNK_BYTES):
                ngrams, counts = np.unique(
                    _extract_ngrams(texts[chunk])[0], return_counts=True
                )
                columns = [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "uses"])
