"""Test that token files match the tokenizer's output and that the format round-trips exactly."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from estatebook.llm import jobs, tokenizing
from estatebook.llm.corpus import get_table_size_bytes
from estatebook.llm.planes import PlaneReader, PlaneWriter
from estatebook.llm.token_files import read_token_files, write_token_files
from tests.llm.support import random_words, sample_corpus, tokenizer_file

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ1'. \t\n\r\x0b\x1c\x85\xa0 ́\x00éΣİ📈",
    "'s",
    "<|endoftext|>",
    "word",
]


def edge_case_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


def expected_rows(rows, tokenizer_name):
    """Yield ``(doc_id, start, n_tokens, ids)`` for each row. ``rows`` must already be sorted."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def serialize_ids(ids, id_bytes, chunk_ids):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, id_bytes, chunk_ids)
    for doc_id, token_ids in enumerate(np.array_split(ids, 7)):
        writer.add(pa.array([doc_id]), np.array([len(token_ids)]), token_ids)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(
    ("id_bytes", "count"), [(1, 1000), (2, 1024), (3, 63), (4, 1000)]
)
def test_arbitrary_id_ranges_round_trip(id_bytes, count):
    rng = np.random.default_rng(id_bytes)
    ids = rng.integers(0, 256**id_bytes, count, dtype=np.uint32)
    reader = PlaneReader(pa.BufferReader(serialize_ids(ids, id_bytes, 64)))
    for start, end in [
        (0, count),
        (0, 0),
        *np.sort(rng.integers(0, count, (50, 2))).tolist(),
    ]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    assert sum(reader.documents["n_tokens"].to_pylist()) == count


def test_corruption_is_detected_and_isolated_to_one_chunk():
    ids = np.random.default_rng(0).integers(0, 50_000, 1000, dtype=np.uint32)
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray(serialize_ids(ids, 2, 100))
    content[40] ^= 1
    reader = PlaneReader(pa.BufferReader(content))
    assert reader.read(100, 900).tolist() == ids[100:].tolist()
    with pytest.raises(Exception, match="checksum"):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(tokenizing, "_LOOKED_UP_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_file(WORDS))
    texts = edge_case_texts(3000)
    encoded = tokenizing.Encoder(tokenizer.to_str(), by_word=True).encode(
        pa.array(texts)
    )
    assert [ids for batch in encoded for ids in batch.to_pylist()] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    with pytest.raises(ValueError, match="white space"):
        tokenizing.Encoder(
            Tokenizer.from_file(tokenizer_file(BYTES)).to_str(), by_word=True
        )


@pytest.mark.parametrize(("name", "by_word"), [(WORDS, True), (BYTES, False)])
def test_files_contain_all_documents_sorted_by_id(name, by_word, spark, tmp_path):
    rows = [(None, "no id"), (-(2**62), None), (-1, "a"), (-1, "b"), (-1, "b")]
    rows += [(3 * i, text) for i, text in enumerate(edge_case_texts(300))]
    rows += [(2**62, " ".join(random_words(40_000, 0)))]
    shuffled = random.Random(0).sample(rows, len(rows))
    docs = spark.createDataFrame(shuffled, "doc_id long, text string")

    folder = f"{tmp_path}/tokens"
    manifest = write_token_files(
        docs, folder, tokenizer_file(name), 2, by_word, 5, chunk_ids=500
    )
    assert manifest.count() == 5
    actual = read_token_files(spark, folder).sort("start").collect()
    assert [tuple(row) for row in actual] == list(expected_rows(rows, name))


def test_sample_corpus_uses_less_than_two_bytes_per_token(spark, tmp_path):
    source = sample_corpus("sf0.001")
    table = pq.read_table(f"{source}/documents.parquet").sort_by("doc_id").to_pydict()
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in expected_rows(zip(table["doc_id"], table["text"]), WORDS)
    ]
    assert (
        sorted(map(tuple, jobs.token_export(spark, source, tmp_path).collect()))
        == expected
    )
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.tokens"))
    assert total_bytes < 2 * sum(n_tokens for _, _, n_tokens, _ in expected)


def test_large_corpus_produces_more_files_than_tasks(spark, tmp_path):
    source = sample_corpus("sf0.001")
    file_bytes = get_table_size_bytes(spark, source, "documents") // 12 + 1
    jobs.token_export(spark, source, tmp_path, file_bytes=file_bytes)
    assert len(list(tmp_path.rglob("*.tokens"))) == 12
