"""Tests for jobs that read the API call log. Tokens and malformed bodies are synthetic."""

import json

import pytest

from estatebook import Estate, Output, api
from estatebook.api import pages
from estatebook.api.listings import item_fields, read_stored_catalog
from estatebook.specification import build_sql
from tests.support import (
    Landing,
    assert_same_rows,
    at,
    api_call,
    flagged,
    item,
    collect_sorted_rows,
)


def page(request_id, call_no, ids, token=None, **more):
    body = {
        "value": [{"id": id, "type": "Report"} for id in ids],
        "continuationToken": token,
    }
    return api_call("items", request_id, call_no, body, **more)


def test_landed_json_is_ingested_once_and_bad_pages_are_quarantined(
    spark, tmp_path, output
):
    responses = [
        page("r", 0, "ab", "t"),
        page("r", 1, "c", "t", minute=5),
        page("r", 2, "x", "t", ok=False),
        page("r", 3, "d"),
        api_call("items", "cut", 0, '{"value": [{"id'),
        api_call("items", "silent", 0, None),
    ]
    lines = [
        json.dumps(row, default=lambda ts: ts.isoformat()) for row in responses * 2
    ]
    (tmp_path / "api_responses.json").write_text("\n".join(lines))

    api.item_listing_ingest(spark, tmp_path, output)
    entries_df = api.item_listing_ingest(spark, tmp_path, output)
    assert collect_sorted_rows(entries_df, "list_pos", "item_id", "listed_at") == [
        (0, "a", at(0)),
        (1, "b", at(0)),
        (2, "c", at(0)),
    ]
    assert collect_sorted_rows(
        flagged(spark, output, "item_entries"), "request_id", "call_no", "problem"
    ) == [
        ("cut", 0, "malformed_body"),
        ("r", 2, "call_failed"),
        ("silent", 0, "no_body"),
    ]


def test_chaining_pages_in_blocks_matches_reference_sql(spark, source, duck):
    parsed_df = pages.parse_pages(
        Estate(spark, source).api_responses, ["items"], item_fields
    )
    entries_df = pages.entries(pages.chain_pages(parsed_df, pages_per_block=2))
    assert_same_rows(
        entries_df.collect(), duck.sql(build_sql("item_listing_ingest")).fetchall()
    )


def test_large_listing_is_read_up_to_first_missing_page(spark, landing):
    landing.add(
        "api_responses", [page("r", n, "ab", "t") for n in range(5000) if n != 2500]
    )
    result_df = api.listing_completeness(spark, landing.root)
    assert collect_sorted_rows(result_df) == [
        ("items", "r", "partial", 2500, 2499, 5000)
    ]


def test_catalog_merge_is_idempotent_and_applies_newer_listings(spark, landing, output):
    def run_merge():
        return collect_sorted_rows(
            api.catalog_merge(spark, landing.root, output), "item_id", "merge_result"
        )

    landing.add(
        "catalog_items", [item("a", "Report", None), item("b", "Report", "Named")]
    )
    landing.add(
        "api_responses",
        [page("whole", 0, "ac"), page("partial", 0, "d", "t", minute=1)],
    )
    assert (
        run_merge()
        == run_merge()
        == [("a", "unchanged"), ("c", "inserted"), ("d", "inserted")]
    )

    landing.add("api_responses", [page("later", 0, "b", minute=2)])
    assert run_merge() == [("b", "updated")]


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that lands pages in a new source and merges them into a shared catalog."""

    def merge_batch(*responses):
        batch_landing = Landing(tmp_path / f"delivery {len(list(tmp_path.iterdir()))}")
        batch_landing.add("catalog_items", [item("initial", "Report", None)])
        batch_landing.add("api_responses", responses)
        api.catalog_merge(spark, batch_landing.root, output)
        return [
            item_id
            for (item_id,) in collect_sorted_rows(
                read_stored_catalog(Output(spark, output)), "item_id"
            )
        ]

    return merge_batch


@pytest.mark.parametrize("order", ["ABA", "BA"])
def test_replayed_or_out_of_order_batch_does_not_restore_deleted_item(order, deliver):
    listings = {"A": page("A", 0, "xy"), "B": page("B", 0, "y", minute=1)}
    assert [deliver(listings[name]) for name in order][-1] == ["y"]


def test_late_page_completes_request_without_reparsing_old_pages(deliver, monkeypatch):
    first_page = page("r", 0, "a", "t")
    last_page = page("r", 2, "c", minute=9)
    late_page = page("r", 1, "b", "t", minute=9)
    other_page = page("other", 0, "d", "t", minute=5)
    assert deliver(first_page, last_page, other_page) == ["a", "d", "initial"]

    parse_inputs = []
    original_parse = pages.parse_pages
    monkeypatch.setattr(
        pages,
        "parse_pages",
        lambda df, *args: parse_inputs.append(df) or original_parse(df, *args),
    )
    assert deliver(first_page, late_page, last_page) == ["a", "b", "c", "d"]
    assert collect_sorted_rows(parse_inputs[-1], "call_no") == [(1,)]


def test_oversized_body_fails_listing_if_malformed_and_raises_if_valid(spark, landing):
    body = json.dumps({"value": [{"id": "x" * 21_000_000}]})
    landing.add("api_responses", [api_call("items", "cut", 0, body[:-5])])
    assert collect_sorted_rows(
        api.listing_completeness(spark, landing.root), "outcome"
    ) == [("failed",)]
    landing.add("api_responses", [api_call("items", "whole", 0, body)])
    with pytest.raises(Exception, match="too large for Spark"):
        api.listing_completeness(spark, landing.root).collect()


def test_flatten_preserves_literals_and_flags_name_collisions(spark, landing, output):
    lone_surrogate = json.dumps(chr(0xD800))
    record = f'{{"a_b": 1, "n": 1.50, "a": {{"b": [1E3, {{"z": 1, "y": null}}]}}, "s": {lone_surrogate}}}'
    bodies = [f'{{"value": [7, {record}, {{"e": {{}}}}]}}', '{"a": NaN}', "[" * 100_000]
    landing.add(
        "api_responses",
        [api_call("any", "r", n, body) for n, body in enumerate(bodies)],
    )

    columns = "record_no", "column_name", "value_text"
    assert collect_sorted_rows(
        api.flatten_responses(spark, landing.root, output), *columns
    ) == [
        (1, "a_b", '[1E3,{"z":1,"y":null}]'),
        (1, "n", "1.50"),
        (1, "s", "?"),
    ]
    assert collect_sorted_rows(
        flagged(spark, output, "response_cells"), *columns, "problem"
    ) == [
        (0, None, "7", "not_an_object"),
        (1, "a_b", "1", "name_clash"),
    ]


def test_git_update_outcomes_are_derived_from_status_polls(spark, landing):
    bodies = {
        "S": {"workspaceHead": "a", "remoteCommitHash": "a"},
        "B": {"workspaceHead": "", "remoteCommitHash": ""},
        "U": {},
    }
    expected = {
        "US": ("up_to_date", 2, 0),
        "BBBSB": ("updated", 4, 2),
        "BUS": ("status_lost", 2, 1),
        "B-S": ("pending", 1, 1),
        "-S": ("pending", 0, 0),
        "-" * 30 + "S": ("pending", 0, 0),
        "U" * 10 + "S": ("retries_exceeded", 10, 0),
        "B" * 20 + "S": ("retries_exceeded", 20, 10),
        "B" * 19 + "S": ("updated", 20, 10),
    }
    calls = [
        api_call("git_status", status_sequence, call_no, bodies[status])
        for status_sequence in expected
        for call_no, status in enumerate(status_sequence)
        if status != "-"
    ]
    landing.add("api_responses", calls)
    result = api.git_update_outcomes(spark, landing.root).collect()
    assert {row.request_id: row[1:] for row in result} == expected


def test_redaction_masks_stored_credentials_and_is_idempotent(spark, landing, output):
    headers = [
        ("AUTHORIZATION", "Bearer made-up"),
        ("authorization", "Basic made-up"),
        ("Accept", "*"),
    ]
    landing.add("api_responses", [api_call("items", "r", 0, None, headers=headers)])
    api.redact_request_headers(spark, landing.root, output)

    stored_df = Output(spark, output).read("redacted_requests")
    masked_headers = tuple(
        zip(dict(headers), ("Bearer ***REDACTED***", "***REDACTED***", "*"))
    )
    assert collect_sorted_rows(stored_df) == [("r", 0, masked_headers, 2)]
    assert collect_sorted_rows(stored_df, api.redaction.redact_headers("headers")) == [
        (masked_headers,)
    ]
