"""Test sharding invariants and compare the row order with a global sort in plain Python."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit, pmod, to_json, xxhash64

from estatebook.llm import jobs
from estatebook.llm.sharding import interleave_shards, write_shards
from tests.llm.support import DOCUMENTS_SCHEMA, collect_by_doc_id, uses_python_workers
from tests.support import executed_plan, collect_sorted_rows

SOURCES = {"hot": 2500, "large": 1000, "small": 130, None: 61, "single": 1}


@pytest.fixture(scope="module")
def docs(spark):
    sources = list(Counter(SOURCES).elements())
    random.Random(0).shuffle(sources)
    return spark.createDataFrame(enumerate(sources), "doc_id long, source string")


def test_partitioned_order_matches_global_sort(docs, as_if_large):
    stratum = to_json(array("source"))
    phase = pmod(xxhash64(lit(5), stratum), lit(2**16)) / 2**16
    ids_by_stratum = defaultdict(list)
    for doc_id, *stratum_key in (
        docs.sort(xxhash64(lit(5), "doc_id")).select("doc_id", stratum, phase).collect()
    ):
        ids_by_stratum[tuple(stratum_key)].append(doc_id)
    expected_order = sorted(
        ((rank + phase) / len(ids), stratum, doc_id)
        for (stratum, phase), ids in ids_by_stratum.items()
        for rank, doc_id in enumerate(
            doc_id for bucket in range(7) for doc_id in ids[bucket::7]
        )
    )

    sharded_rows = interleave_shards(docs, 7, seed=5).collect()
    assert [row.doc_id for row in sharded_rows] == [
        doc_id for _, _, doc_id in expected_order
    ]
    assert sharded_rows == sorted(sharded_rows, key=lambda row: (row.shard, row.slot))


def test_shards_are_balanced_contiguous_and_stratified(docs):
    shards = defaultdict(list)
    for row in interleave_shards(docs, 12).collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row.source)
    assert list(shards) == list(range(12))
    assert {len(sources) for sources in shards.values()} == {307, 308}
    for window in [*shards.values(), *(sources[40:90] for sources in shards.values())]:
        for source, n_rows in SOURCES.items():
            assert (
                abs(window.count(source) - len(window) * n_rows / sum(SOURCES.values()))
                < 3
            )


def test_assignment_depends_only_on_rows_and_seed(docs, configure):
    baseline = collect_sorted_rows(interleave_shards(docs, 4))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(interleave_shards(docs.repartition(5), 4)) == baseline
    assert collect_sorted_rows(interleave_shards(docs, 4, seed=1)) != baseline


def test_duplicate_documents_are_assigned_to_different_shards(docs):
    hot_docs = docs.filter("source = 'hot'")
    sharded_df = interleave_shards(hot_docs.union(hot_docs).union(hot_docs), 10)
    assert sharded_df.select("doc_id", "shard").distinct().count() == 3 * SOURCES["hot"]


def test_shard_files_store_rows_in_slot_order(docs, tmp_path):
    written_df = write_shards(interleave_shards(docs, 3), f"{tmp_path}/shards")
    assert written_df.count() == sum(SOURCES.values())
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_small_input_leaves_shards_empty_and_reports_sizes_in_bytes(spark, tmp_path):
    rows = [(1, "é📈", "en", "a"), (2, None, None, None), (3, "", "en", "a")]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sharded_df = jobs.shard_assignment(spark, tmp_path)
    actual = collect_by_doc_id(sharded_df)
    assert [(actual[n].size, actual[n].slot) for n in (1, 2, 3)] == [
        (22, 0),
        (16, 0),
        (16, 0),
    ]
    assert actual[2].text_crc32 == actual[3].text_crc32 == 0
    assert not uses_python_workers(executed_plan(sharded_df))
    assert (
        sum(row.n_documents for row in jobs.shard_export(spark, tmp_path).collect())
        == 3
    )
