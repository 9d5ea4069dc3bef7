"""Pack many small records into one binary row to reduce shuffle overhead.

Each row costs about 30 bytes, and a corpus has roughly one shingle per six bytes of text. A task
therefore packs its records for each group together, using only the bytes each field needs.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from estatebook.llm.words import offsets, find_run_starts

SCHEMA = "group int, records binary"


def pack(
    groups: np.ndarray, fields: Sequence[np.ndarray], widths: Sequence[int]
) -> pa.RecordBatch:
    """Pack records into one row per group, keeping the low ``widths`` bytes of each 64-bit field."""
    order = np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )
    records = np.empty((len(order), sum(widths)), np.uint8)
    for field, (start, end) in zip(fields, pairwise(offsets(widths))):
        records[:, start:end] = (
            field[order].view(np.uint8).reshape(-1, 8)[:, : end - start]
        )
    groups = groups[order].astype(np.int32)
    run_starts = find_run_starts(groups)
    byte_offsets = np.append(run_starts, len(order)) * sum(widths)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.ravel())]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(run_starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch({"group": groups[run_starts], "records": payloads})


def unpack_records(packed_rows: pa.Table, widths: Sequence[int]) -> list[np.ndarray]:
    """Unpack all records into one unsigned 64-bit integer array per field."""
    packed = b"".join(packed_rows["records"].to_pylist())
    records = np.frombuffer(packed, np.uint8).reshape(-1, sum(widths))
    fields = np.zeros((len(widths), len(records), 8), np.uint8)
    for field, (start, end) in zip(fields, pairwise(offsets(widths))):
        field[:, : end - start] = records[:, start:end]
    return list(fields.view(np.uint64)[:, :, 0])
