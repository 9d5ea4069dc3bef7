"""Read-only memory-mapped arrays shared by a node's Python workers, and array-backed hash tables.

Every worker unpickles its own copy of a broadcast variable, so memory use grows with the core
count. Workers instead memory-map these arrays from one Arrow file and share the OS page cache.
"""

import os
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from estatebook.sources import filesystem
from estatebook.sources.scratch import get_scratch_folder

ABSENT = -1

_MOUNTED = "file:"
# Keep the load factor of small tables low so that most lookups need only one probe.
_MIN_SLOTS = 1 << 18


def share(spark: SparkSession, arrays: Mapping[str, np.ndarray | pa.Array]) -> str:
    """Write the arrays to the shared scratch directory and return the address for `open_shared`.

    On a mounted filesystem, the file is mapped in place. Otherwise Spark copies it once to each
    executor, including replacements for lost executors. The file lasts until the application ends.
    """
    filename = f"{uuid.uuid4().hex}.arrow"
    location = filesystem.qualify_location(
        spark, f"{get_scratch_folder(spark)}/{filename}"
    )
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(columns, names=list(arrays))
    with filesystem.created(spark, location) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    if location.startswith(_MOUNTED):
        return location.removeprefix(_MOUNTED)
    spark.sparkContext.addFile(location)
    return filename


def open_shared(address: str) -> dict[str, pa.Array]:
    """Return zero-copy views of the arrays written by `share`. Call this from within a task."""
    with pa.memory_map(
        address if os.path.isabs(address) else SparkFiles.get(address)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values for name in batch.schema.names}


def build_hash_table(keys: np.ndarray) -> np.ndarray:
    """Build an open-addressing table of indices into distinct 64-bit hashes (load factor < 0.5)."""
    slots = np.full(
        max(_MIN_SLOTS, 1 << (2 * len(keys)).bit_length()), ABSENT, np.int32
    )
    pending = np.arange(len(keys), dtype=np.int32)
    probes = keys.view(np.int64) & (len(slots) - 1)
    while len(pending):
        is_free = slots[probes] == ABSENT
        slots[probes[is_free]] = pending[is_free]
        has_collision = slots[probes] != pending
        pending = pending[has_collision]
        probes = (probes[has_collision] + 1) & (len(slots) - 1)
    return slots


def find(queries: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return each query hash's index in ``keys``, or `ABSENT`, using `build_hash_table` slots."""
    probes = queries.view(np.int64) & (len(slots) - 1)
    key_indices = slots[probes]
    pending = np.flatnonzero(key_indices != ABSENT)
    while len(pending := pending[keys[key_indices[pending]] != queries[pending]]):
        probes[pending] = next_probes = (probes[pending] + 1) & (len(slots) - 1)
        key_indices[pending] = candidates = slots[next_probes]
        pending = pending[candidates != ABSENT]
    return key_indices
