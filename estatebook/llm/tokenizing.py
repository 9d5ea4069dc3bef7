"""Encode texts as token ids within a Spark task, using the ``tokenizers`` library."""

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from estatebook.llm.words import offsets, chunk_texts

_IDS_TYPE = pa.list_(pa.uint32())
_ENCODE_CHUNK_BYTES = 1 << 16
_LOOKED_UP_BYTES = 12 << 20
_REMEMBERED_BYTES = 96 << 20
_PROBE_TEXTS = ["Two words,\tand\n\na  line. ", " it's 1 234 ?! ́e \r\n"]


class Encoder:
    """A tokenizer loaded from a JSON string, with truncation, padding and special tokens disabled.

    With ``by_word``, texts are split on whitespace and each distinct word is tokenized once and
    cached. This is many times faster and gives the same ids for any tokenizer that discards
    whitespace. Other tokenizers raise ``ValueError`` in this mode.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark allocates one core per task, but the library would start a thread per host core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS_TYPE)
        probes = pa.array(_PROBE_TEXTS)
        if by_word and self._encode_words(probes) != self._encode_whole(probes):
            raise ValueError(
                "This tokenizer keeps white space, so it cannot encode word by word."
            )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids for consecutive chunks of ``texts``, which must not contain nulls."""
        encode = self._encode_words if self.by_word else self._encode_whole
        return (
            encode(texts[chunk].cast(pa.string()))
            for chunk in chunk_texts(texts, _LOOKED_UP_BYTES)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for chunk in chunk_texts(texts, _ENCODE_CHUNK_BYTES):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        word_lists = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_whole(dict_array.dictionary[num_cached:])]
        )
        self._words = dict_array.dictionary

        ids_per_word = self._ids.take(dict_array.indices[num_cached:])
        text_starts = offsets(word_lists.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_starts), ids_per_word.values
        )
