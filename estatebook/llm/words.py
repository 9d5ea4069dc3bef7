"""Words and n-grams of many texts at once, as NumPy arrays inside a task."""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_CHUNK_BYTES = 1 << 19
_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str) -> bytes:
    """A table for `bytes.translate` that lower-cases A-Z and turns the separators into spaces."""
    before = string.ascii_uppercase + separators
    after = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(before.encode(), after.encode())


_ASCII = [chr(code) for code in range(128)]

# What a word is made of. Characters beyond ASCII always belong to a word.
NON_BLANKS = build_translation_table(string.whitespace)
ALPHANUMERICS = build_translation_table(
    "".join(char for char in _ASCII if not char.isalnum())
)
LETTERS = build_translation_table(
    "".join(char for char in _ASCII if not char.isalpha())
)


def chunk_texts(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, so that memory does not depend on the batch."""
    return chunk_by_length(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def chunk_by_length(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive runs of elements whose lengths add up to about ``size``; at least one."""
    starts = find_run_starts(offsets(lengths)[:-1] // size)[1:].tolist()
    return (slice(start, end) for start, end in pairwise([0, *starts, len(lengths)]))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def offsets(counts) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a row differs from the one before it, in any of the columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(differs)


def places(counts: np.ndarray) -> np.ndarray:
    """For runs of these lengths, each element's place within its run."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def sliding_byte_windows(text: bytes, width: int) -> np.ndarray:
    """The ``width`` bytes from every position of the text as one integer each, without a copy."""
    return np.ndarray(len(text) - width + 1, f"<u{width}", text, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, as the SplitMix64 generator does."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class HashedWords:
    """The words of some texts as 64-bit hashes, all in one array.

    ``counts`` has the number of words of each text, and ``places`` each word's place in its text.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        encoded = to_utf8_bytes(texts)
        text = b" ".join([b"", *encoded, b" " * 8]).translate(table)
        inside = np.frombuffer(text, np.uint8) != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[0::2].copy(), edges[1::2]
        self.counts = np.diff(
            np.searchsorted(starts, offsets([len(one) + 1 for one in encoded]))
        )
        self.places = places(self.counts)
        self._heads, self.hashes = _hash_words(text, starts, ends - starts)

    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def beginnings(self, length: int) -> np.ndarray:
        """A hash of the first ``length`` bytes, eight at most, of each word."""
        return splitmix64(self._heads & _LOW_BYTE_MASKS[length])

    def ngrams(self, width: int) -> np.ndarray:
        """A hash of the ``width`` words that end at each word; of fewer at the start of a text."""
        grams = self.hashes.copy()
        factors = splitmix64(np.arange(width)) | np.uint64(1)
        for back in range(1, width):
            earlier = self.hashes[:-back] * factors[back]
            earlier[self.places[back:] < back] = 0
            grams[back:] += earlier
        return splitmix64(grams)


def _hash_words(
    text: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each word's first eight-byte chunk, and the sum of all, scrambled by their places in it."""
    eights = sliding_byte_windows(text, 8)

    def chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # Spaces become zeros, so the padding of a short chunk equals no byte of any word.
        return (eights[positions] ^ _EIGHT_SPACES) & _LOW_BYTE_MASKS[
            np.minimum(remaining, 8)
        ]

    heads = chunks(starts, lengths)
    hashes = splitmix64(heads)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    word = np.repeat(long, further)
    skipped = 8 * places(further) + 8
    tails = splitmix64(
        chunks(starts[word] + skipped, lengths[word] - skipped) ^ splitmix64(skipped)
    )
    hashes[long] += np.add.reduceat(tails, offsets(further)[:-1])
    return heads, hashes
