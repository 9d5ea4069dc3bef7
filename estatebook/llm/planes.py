"""Token file format: compressed byte planes, a chunk index and a document table.

    chunk 0: plane 0, plane 1, ...      one zstandard frame per plane
    chunk 1: ...
    chunk index                         plane start offsets and the final end offset, as int64
    documents                           (doc_id, n_tokens) as an Arrow stream
    trailer                             index and table offsets, ids per chunk, bytes per id, magic

The token ids of all documents are concatenated and split into fixed-size chunks. Plane ``k`` of a
chunk holds byte ``k`` of each id. Low and high bytes have different distributions, so they compress
better separately. Reading a range of ids only decompresses the chunks it overlaps.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"TOKPLN01"
_TRAILER_FORMAT = "<qqii8s"

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})


class PlaneWriter:
    """Streaming writer for one token file. Buffers less than one chunk of ids between calls."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, chunk_ids: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._chunk_ids = chunk_ids
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._index = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their ``lengths`` and concatenated ``token_ids``."""
        self._documents.append(
            pa.record_batch([doc_ids.to_pylist(), lengths], schema=DOCUMENTS_SCHEMA)
        )
        self._pending = np.concatenate([self._pending, token_ids], dtype="<u4")
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> pa.Table:
        """Flush buffered ids, write the file metadata and return the document table."""
        if len(self._pending):
            self._write_chunk()
        self._stream.write(np.array(self._index, "<i8").tobytes())
        documents = pa.Table.from_batches(self._documents)
        table_offset = self._stream.tell()
        table_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(table_buffer, DOCUMENTS_SCHEMA) as writer:
            writer.write_table(documents)
        self._stream.write(table_buffer.getvalue())
        trailer_fields = (
            self._index[-1],
            table_offset,
            self._chunk_ids,
            self._id_bytes,
            _MAGIC,
        )
        self._stream.write(struct.pack(_TRAILER_FORMAT, *trailer_fields))
        return documents

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        for plane in chunk.view(np.uint8).reshape(-1, 4).T[: self._id_bytes]:
            num_bytes = self._stream.write(
                self._compressor.compress(np.ascontiguousarray(plane))
            )
            self._index.append(self._index[-1] + num_bytes)


class PlaneReader:
    """Random-access reader for one token file. ``documents`` lists its documents in file order."""

    def __init__(self, file: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer_offset = max(file.size() - trailer_size, 0)
        trailer = file.read_at(trailer_size, trailer_offset)
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        index_offset, table_offset, self._chunk_ids, self._id_bytes, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._index = np.frombuffer(
            file.read_at(table_offset - index_offset, index_offset), "<i8"
        )
        self.documents = pa.ipc.open_stream(
            file.read_at(trailer_offset - table_offset, table_offset)
        ).read_all()

    def read(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids from position ``start`` in this file, using a single read."""
        first_chunk, offset_in_chunk = divmod(start, self._chunk_ids)
        num_chunks = -(-(offset_in_chunk + count) // self._chunk_ids)
        offsets = self._index[first_chunk * self._id_bytes :][
            : num_chunks * self._id_bytes + 1
        ].tolist()
        compressed = pa.BufferReader(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        )
        token_bytes = np.zeros((num_chunks, self._chunk_ids, 4), np.uint8)
        for plane_index, length in enumerate(np.diff(offsets)):
            plane = np.frombuffer(
                self._decompressor.decompress(compressed.read(length)), np.uint8
            )
            chunk_index, byte_index = divmod(plane_index, self._id_bytes)
            token_bytes[chunk_index, : len(plane), byte_index] = plane
        return token_bytes.view("<u4").ravel()[
            offset_in_chunk : offset_in_chunk + count
        ]
