"""Test that WARC archives round-trip exactly. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import http.client
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from estatebook.llm.warc import read_records, resolve_revisits, write_archives
from tests.support import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, payload binary"
LARGE_PAYLOAD = "é".encode() * 500
ADVERSARIAL_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00\xff" * 40_000


def page_url(page_id):
    return f"https://pages.example/{page_id}"


def make_pages(spark, payloads):
    return spark.createDataFrame(
        [(n, page_url(n), body) for n, body in payloads.items()], PAGES_SCHEMA
    )


def test_payloads_round_trip_and_large_payloads_are_deduplicated(spark, tmp_path):
    payloads = {
        1: LARGE_PAYLOAD,
        10: LARGE_PAYLOAD,
        9: LARGE_PAYLOAD,
        2: LARGE_PAYLOAD[:999],
        3: LARGE_PAYLOAD[:999],
        4: ADVERSARIAL_PAYLOAD,
        5: None,
    }
    folder = f"{tmp_path}/a földer, 100%20"
    write_archives(make_pages(spark, payloads), folder)

    records = read_records(spark, folder)
    assert collect_sorted_rows(
        records.filter("payload IS NULL"), "page_id", "record_type"
    ) == [
        (1, "revisit"),
        (9, "revisit"),
    ]
    expected = [
        (
            n,
            page_url(n),
            body or b"",
            hashlib.sha1(body or b"").hexdigest(),
            {1: 10, 9: 10}.get(n),
        )
        for n, body in payloads.items()
    ]
    columns = "page_id", "url", "payload", "payload_digest", "refers_to"
    assert_same_rows(collect_sorted_rows(resolve_revisits(records), *columns), expected)


def parse_with_stdlib(folder):
    """Yield the headers and payload of each non-warcinfo record using the stdlib HTTP parser."""
    for file in Path(folder).glob("*.warc.gz"):
        with gzip.open(file) as stream:
            while version := stream.readline():
                headers = http.client.parse_headers(stream)
                block = io.BytesIO(stream.read(int(headers["Content-Length"])))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                if headers["WARC-Type"] != "warcinfo":
                    block.readline()
                    http.client.parse_headers(block)
                    yield headers, block.read()


def test_independently_parsed_records_match_brute_force_deduplication(spark, tmp_path):
    rng = random.Random(0)
    bodies = [rng.randbytes(size) for size in (0, 1, 999, 1000, 1001, 70_000) * 4]
    payloads = {
        page_id: rng.choice(bodies) for page_id in rng.sample(range(-99, 999), 150)
    }
    write_archives(make_pages(spark, payloads), f"{tmp_path}/archives")

    expected = []
    for page_id, body in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == body
        )
        is_revisit = len(body) >= 1000 and canonical_id != page_id
        record = (
            ("revisit", page_url(canonical_id), b"")
            if is_revisit
            else ("response", None, body)
        )
        expected.append((page_url(page_id), *record))
    names = "WARC-Target-URI", "WARC-Type", "WARC-Refers-To-Target-URI"
    records = parse_with_stdlib(tmp_path / "archives")
    assert_same_rows(
        [(*map(headers.get, names), body) for headers, body in records], expected
    )


def test_index_locates_individual_records_with_standard_headers(spark, tmp_path):
    folder = tmp_path / "archives"
    date = datetime(2025, 3, 1, tzinfo=UTC)
    index = write_archives(
        make_pages(spark, {1: LARGE_PAYLOAD, 2: LARGE_PAYLOAD}), str(folder), date=date
    )

    headers = {}
    for entry in index.collect():
        member = (folder / entry.file).read_bytes()[entry.offset :][: entry.length]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers[entry.page_id] = fields = dict(line.split(": ", 1) for line in lines)
        assert (version, len(block)) == ("WARC/1.1", int(fields["Content-Length"]) + 4)

    digest = "sha1:" + base64.b32encode(hashlib.sha1(LARGE_PAYLOAD).digest()).decode()
    revisit, response = headers[1], headers[2]
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"] == digest
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == page_url(2)
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2025-03-01T00:00:00Z"
    )
    assert revisit["WARC-Profile"].endswith("/revisit/identical-payload-digest")


def test_handles_missing_ids_and_urls_duplicates_and_line_breaks(spark, tmp_path):
    rows = [
        (None, None, LARGE_PAYLOAD),
        (1, "a b\r\nWARC-Type: x", LARGE_PAYLOAD),
        (2, "", b"x"),
        (2, "", b"x"),
    ]
    write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), f"{tmp_path}/archives")
    records = resolve_revisits(read_records(spark, f"{tmp_path}/archives")).collect()
    assert_same_rows(
        [
            (row.page_id, row.url[:11], row.refers_to)
            for row in records
            if row.page_id == 1
        ],
        [(1, "a%20b%0D%0A", None)],
    )
    missing_url_rows = [
        (row.page_id, row.refers_to) for row in records if row.url == row.record_id
    ]
    assert_same_rows(missing_url_rows, [(None, 1), (2, None)])


def test_duplicate_payloads_are_distributed_across_archives(
    spark, tmp_path, as_if_large
):
    pages = make_pages(spark, dict.fromkeys(range(4000), LARGE_PAYLOAD))
    index = write_archives(pages, f"{tmp_path}/archives")
    assert (
        max(count for _, count in collect_sorted_rows(index.groupBy("file").count()))
        < 700
    )
    records = resolve_revisits(
        read_records(spark, f"{tmp_path}/archives", payloads=False)
    )
    assert collect_sorted_rows(records.groupBy("refers_to").count()) == [
        (3999, 3999),
        (None, 1),
    ]


def make_raw_record(kind, block, *lines):
    header = "\r\n".join(
        ["WARC/1.0", f"warc-type: {kind}", *lines, f"content-length: {len(block)}"]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_reads_third_party_archives_and_leaves_orphan_revisits_unresolved(
    spark, tmp_path
):
    digest = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'body').hexdigest()}"
    records = [
        make_raw_record("warcinfo", b"software: none"),
        make_raw_record(
            "response", b"HTTP/1.1 200\r\n\r\nbody", "Content-Type: application/http"
        ),
        make_raw_record("revisit", b"", digest),
        make_raw_record("revisit", b"", f"WARC-Payload-Digest: sha1:{'A' * 32}"),
    ]
    Path(tmp_path, "plain.warc").write_bytes(b"".join(records))
    resolved_df = resolve_revisits(read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved_df, "record_type", "payload") == [
        ("response", b"body"),
        ("revisit", None),
        ("revisit", b"body"),
    ]


def test_rejects_truncated_archive_and_existing_output_directory(spark, tmp_path):
    Path(tmp_path, "cut.warc").write_bytes(make_raw_record("response", b"x" * 50)[:-20])
    with pytest.raises(Exception, match="cut short"):
        read_records(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, {1: b""}), str(tmp_path))
