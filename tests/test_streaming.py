"""Tests that streams match batch results for any micro-batch split and recover from failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from estatebook import Output, api, streaming
from estatebook.sources import tables as batch_tables
from estatebook.sources.tables import BatchTable
from estatebook.specification import build_sql
from tests.support import (
    assert_same_rows,
    at,
    read_batch_table,
    folder_size_bytes,
    api_call,
    definition_fetch,
    definition_part,
    collect_sorted_rows,
    uid,
    workspace,
)

# Source table for each stream that writes to a `BatchTable`.
STREAMS = {
    "stream_api_error_rates": "api_responses",
    "stream_definition_store": "item_definitions",
    "stream_item_listings": "api_responses",
    "stream_name_resolution": "name_references",
    "stream_operation_outcomes": "api_responses",
    "stream_refresh_states": "refreshes",
    "stream_request_redaction": "api_responses",
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_is_exactly_once_after_mid_batch_failure(
    name, spark, tables, duck, landing, output, monkeypatch
):
    job = getattr(streaming, name)
    source_table = STREAMS[name]
    rows = random.Random(name).sample(tables[source_table], len(tables[source_table]))
    for static_table in ("workspaces", "tenant_objects"):
        landing.add(static_table, tables[static_table])
    landing.add(source_table, rows[0::3])
    landing.add(source_table, rows[1::3])

    original_add = BatchTable.add

    def add_then_fail(self, batch, batch_id):
        original_add(self, batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after a write")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after a write"
    ):
        patch.setattr(BatchTable, "add", add_then_fail)
        job(spark, landing.root, output, files_per_batch=1)

    landing.add(source_table, rows[2::3])
    result_df = job(spark, landing.root, output, files_per_batch=1)
    assert_same_rows(result_df.collect(), duck.sql(build_sql(name)).fetchall())


def test_upserts_handle_compaction_replays_and_uncommitted_writes(
    spark, output, monkeypatch
):
    def make_batch(*rows):
        return spark.createDataFrame(rows, "key string, value int").coalesce(1)

    monkeypatch.setattr(batch_tables, "BATCHES_PER_PERIOD", 2)
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 3)
    out = Output(spark, output)
    table = BatchTable(out, "t", make_batch().schema, ["key"])
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.add(make_batch(("shared", batch_id), (f"own {batch_id}", 0)), batch_id)
        table.add(make_batch(("replayed", 0)), batch_id)
    Path(output, "t", "00000002", "0-4-unfinished").mkdir(parents=True)

    stored_df = BatchTable.open(out, "t").read()
    assert collect_sorted_rows(stored_df) == [
        *((f"own {n}", 0) for n in range(4)),
        ("shared", 3),
    ]
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 2
    assert collect_sorted_rows(
        table.read(matching=make_batch(("shared", 0)).select("key"))
    ) == [("shared", 3)]


def test_small_updates_do_not_rewrite_large_definition_store(
    spark, landing, output, monkeypatch
):
    def add_definitions(item_count, minute):
        rng = random.Random(minute)
        fetches = [
            definition_fetch(str(n), {"file": rng.randbytes(20_000)}, minute)
            for n in range(item_count)
        ]
        landing.add("item_definitions", fetches)

    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 3)
    add_definitions(300, 0)
    streaming.stream_definition_store(spark, landing.root, output)
    initial_size = folder_size_bytes(f"{output}/definition_store")
    for minute in range(1, 6):
        add_definitions(1, minute)
    stored_df = streaming.stream_definition_store(
        spark, landing.root, output, files_per_batch=1
    )
    assert collect_sorted_rows(stored_df.groupBy("fetched_at").count()) == [
        (at(0), 299),
        (at(5), 1),
    ]
    assert (
        folder_size_bytes(f"{output}/definition_store") - initial_size
        < initial_size / 10
    )


def test_rejected_files_are_quarantined_once(spark, landing, output):
    for _ in range(2):
        landing.add(
            "item_definitions",
            [
                definition_fetch(
                    "a", [definition_part("../out", "x"), definition_part("in", "y")]
                )
            ],
        )
    stored_df = streaming.stream_definition_store(
        spark, landing.root, output, files_per_batch=1
    )
    assert collect_sorted_rows(stored_df, "file_path") == [("in",)]
    rejected_df = BatchTable.open(Output(spark, output), "refused_files").read()
    assert collect_sorted_rows(rejected_df, "file_path", "verdict") == [
        ("../out", "unsafe_path")
    ]


def test_late_and_duplicate_calls_are_counted_once(spark, landing, output):
    for batch in ([(0, 0), (1, 600_000)], [(2, 1), (0, 0)]):
        landing.add(
            "api_responses",
            [api_call("any", "r", n, "", minute) for n, minute in batch],
        )
        rates_df = streaming.stream_api_error_rates(spark, landing.root, output)
    assert set(collect_sorted_rows(rates_df, "hour_start", "calls")) == {
        (at(0), 2),
        (at(600_000), 1),
    }


@pytest.mark.parametrize("writes", [1, 2])
def test_failure_between_aggregate_and_dedup_writes_preserves_counts(
    writes, spark, landing, output, monkeypatch
):
    def ingest_calls(*call_numbers):
        landing.add(
            "api_responses",
            [api_call("any", "r", call_no, "") for call_no in call_numbers],
        )
        return streaming.stream_api_error_rates(spark, landing.root, output)

    original_add = BatchTable.add
    completed_writes = []

    def add_then_fail(self, batch, batch_id):
        completed_writes.append(original_add(self, batch, batch_id))
        if len(completed_writes) == writes:
            raise RuntimeError("stopped after a write")

    ingest_calls(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after a write"
    ):
        patch.setattr(BatchTable, "add", add_then_fail)
        ingest_calls(1, 2, 2, 3)
    assert collect_sorted_rows(ingest_calls(0, 3, 4), "calls") == [(5,)]


def test_dedup_lookup_scans_only_hours_in_current_batch(
    spark, landing, output, configure
):
    def ingest_calls(calls):
        landing.add("api_responses", calls)
        return streaming.stream_api_error_rates(spark, landing.root, output)

    def get_total_bytes_read():
        fs_stats = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    def measure_bytes_read(call):
        bytes_before = get_total_bytes_read()
        ingest_calls([call])
        return get_total_bytes_read() - bytes_before

    rng = random.Random(0)
    history = [api_call("any", rng.randbytes(64).hex(), 0, "") for _ in range(20_000)]
    ingest_calls(history)
    # Hadoop does not count the bytes of vectored reads.
    configure({"parquet.hadoop.vectored.io.enabled": "false"})
    assert (
        measure_bytes_read(api_call("any", "new", 0, "", 120))
        < measure_bytes_read(history[0]) / 10
    )
    stored_df = read_batch_table(spark, output, "api_error_rates")
    assert set(collect_sorted_rows(stored_df, "hour_start", "calls")) == {
        (at(0), 20_000),
        (at(120), 1),
    }
    assert not Path(output, "api_error_rates.progress", "state").exists()


def test_late_polls_update_outcomes_without_state_store(
    spark, landing, output, monkeypatch
):
    def make_poll(request_id, call_no, status):
        return api_call(
            "operations",
            request_id,
            call_no,
            {"status": status},
            minute=-call_no * 9999,
        )

    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 3)
    history = [make_poll(uid(i), 5, "Succeeded") for i in range(20_000)]
    landing.add(
        "api_responses",
        history + [make_poll("slow", n, "Running") for n in range(4, 11)],
    )
    streaming.stream_operation_outcomes(spark, landing.root, output)
    initial_size = folder_size_bytes(output)
    for i in reversed(range(4)):
        late_polls = [make_poll("slow", i, "Running"), make_poll(uid(i), i, "Failed")]
        landing.add("api_responses", [*late_polls, make_poll(uid(9), 9 - i, "Failed")])
    outcomes_df = streaming.stream_operation_outcomes(
        spark, landing.root, output, files_per_batch=1
    )

    expected = (
        api.operation_outcomes(spark, landing.root)
        .select(outcomes_df.columns)
        .collect()
    )
    assert_same_rows(outcomes_df.collect(), expected)
    counts_df = (
        read_batch_table(spark, output, "operation_outcomes").groupBy("outcome").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("failed", 4),
        ("ok", 19_996),
        ("retries_exceeded", 1),
    ]
    assert not Path(output, "operation_outcomes.progress", "state").exists()
    assert folder_size_bytes(output) - initial_size < initial_size / 10


def test_buffers_only_out_of_order_pages_and_keeps_one_row_per_request(
    spark, landing, output
):
    def make_page(request_id, call_no, token):
        return api_call(
            "items", request_id, call_no, {"value": [{}], "continuationToken": token}
        )

    landing.add(
        "api_responses",
        [
            make_page("whole", 0, "t"),
            make_page("whole", 1, ""),
            make_page("gap", 1, ""),
        ],
    )
    landing.add(
        "api_responses",
        [
            make_page("gap", 0, "t"),
            make_page("whole", 1, ""),
            make_page("whole", 2, ""),
        ],
    )
    entries_df = streaming.stream_item_listings(
        spark, landing.root, output, files_per_batch=1
    )
    expected = [("gap", 0), ("gap", 1), ("whole", 0), ("whole", 1)]
    assert collect_sorted_rows(entries_df, "request_id", "list_pos") == expected
    requests_df = read_batch_table(spark, output, "listing_requests")
    assert collect_sorted_rows(requests_df, "pages_read", "is_open") == [(2, False)] * 2
    buffered_pages_df = read_batch_table(spark, output, "listing_waiting_pages")
    assert collect_sorted_rows(buffered_pages_df, "request_id", "call_no") == [
        ("gap", 1)
    ]


def test_unresolved_references_are_written_to_separate_table(spark, landing, output):
    base_row = {"asked_at": at(0), "kind": "workspace"}
    references = [
        dict(reference_id=n, reference_text=t) for n, t in enumerate(["Shop", "shop"])
    ]
    landing.add("workspaces", [workspace("w", "Shop")])
    landing.add("name_references", [base_row | reference for reference in references])
    resolved_df = streaming.stream_name_resolution(spark, landing.root, output)
    assert collect_sorted_rows(resolved_df, "reference_id", "resolved_id") == [
        (0, "w"),
        (1, None),
    ]
    unresolved_df = read_batch_table(spark, output, "unresolved_references")
    assert collect_sorted_rows(unresolved_df, "reference_text") == [("shop",)]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, landing, output
):
    def wait_until(condition):
        deadline = time.monotonic() + 300
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job = partial(streaming.stream_request_redaction, interval="1 second")
        future = pool.submit(job, spark, landing.root, output)
        wait_until(lambda: spark.streams.active or future.done())
        (query,) = spark.streams.active
        try:
            for request_id in "ab":
                landing.add(
                    "api_responses",
                    [api_call("any", request_id, 0, "", headers=[("k", "v")])],
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result(), "request_id") == [("a",), ("b",)]
