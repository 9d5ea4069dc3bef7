"""Test memory-mapped arrays shared with workers, and their hash tables against a dict."""

import subprocess
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from estatebook.llm import decontamination, mapped
from estatebook.llm.automaton import Automaton
from estatebook.llm.words import splitmix64


@pytest.mark.parametrize(
    ("count", "low_bits"),
    [*product([0, 1, 2, 1023, 1024], [0, 0xFFFFF]), (2**18 - 1, 0)],
)
def test_hash_table_matches_dict_even_when_all_keys_collide_in_last_slot(
    count, low_bits
):
    lookup_keys = splitmix64(np.arange(2 * count + 3)) | np.uint64(low_bits)
    keys = lookup_keys[: 2 * count : 2].copy()
    index_by_key = {key: index for index, key in enumerate(keys.tolist())}
    actual = mapped.find(lookup_keys, keys, mapped.build_hash_table(keys))
    assert actual.tolist() == [
        index_by_key.get(key, mapped.ABSENT) for key in lookup_keys.tolist()
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_tasks_read_shared_arrays_zero_copy(is_mounted, spark, monkeypatch):
    if not is_mounted:
        monkeypatch.setattr(mapped, "_MOUNTED", "none:")
    arrays = {
        "numbers": np.arange(1 << 20),
        "names": pa.array(["é", None]),
        "none": np.zeros(0),
    }
    location = mapped.share(spark, arrays)
    open_shared = mapped.open_shared

    def read_shared_arrays(_):
        bytes_before = pa.total_allocated_bytes()
        shared_arrays = open_shared(location)
        summary = {
            "total": shared_arrays["numbers"].to_numpy().sum()
            + len(shared_arrays["none"]),
            "names": shared_arrays["names"].to_pylist(),
            "allocated": pa.total_allocated_bytes() - bytes_before,
        }
        yield pa.RecordBatch.from_pylist([summary])

    schema = "total long, names array<string>, allocated long"
    rows = (
        spark.range(4, numPartitions=4).mapInArrow(read_shared_arrays, schema).collect()
    )
    assert [row[:2] for row in rows] == [(arrays["numbers"].sum(), ["é", None])] * 4
    assert max(row.allocated for row in rows) < 1 << 12


def test_memory_mapped_automaton_matches_original_and_is_zero_copy(spark):
    original = Automaton.of(pa.array(["a b c d", "b c e", "c"]), 3)
    loaded = Automaton.from_arrays(
        mapped.open_shared(mapped.share(spark, original.to_arrays()))
    )
    assert loaded.window == 3
    for expected, actual in zip(original[1:], loaded[1:]):
        assert np.array_equal(expected, actual) and expected.dtype == actual.dtype
        assert not actual.flags.writeable and not actual.flags.owndata


def test_scan_code_unpickles_without_package_installed():
    pickled_code = cloudpickle.dumps(
        [mapped.open_shared, Automaton, decontamination._scan]
    )
    script = "import pickle, sys; sys.modules['estatebook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_code, check=True)
