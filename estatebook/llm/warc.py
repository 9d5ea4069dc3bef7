"""Read and write WARC 1.1 web archives, deduplicating payloads with revisit records.

Only record headers are shuffled by payload digest, and they are partially aggregated first, so a
page with millions of copies does not cause skew. Payloads are shuffled once and distributed evenly
across the writer tasks. To deduplicate existing archives, read them, resolve their revisits and
write them again.
"""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from estatebook.llm.columns import get_shuffle_partitions
from estatebook.llm.words import chunk_texts
from estatebook.operators.joins import lookup
from estatebook.sources import files, filesystem
from estatebook.sources.output import committing_writer
from estatebook.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_GZIP_LEVEL = 3
_BATCH_BYTES = 8 << 20
_BATCH_RECORDS = 4096
# Maximum number of duplicate payload digests to broadcast, at about 150 bytes per entry.
_MAX_HOT_PAYLOADS = 100_000

_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(("file", "record_id"), pa.string())
    | dict.fromkeys(("page_id", "offset", "length"), pa.int64())
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    date: datetime | None = None,
) -> DataFrame:
    """Write ``(page_id, url, payload)`` rows to a new folder as ``.warc.gz`` files.

    Payloads of at least ``min_bytes`` are deduplicated by SHA-1: the page with the largest ID is
    written as a response and the others as revisits. Each record gets new headers, dated ``date``
    (default: now), and is compressed as a separate gzip member. Returns the ``<folder>/index``
    table, which is committed after all archives are complete and holds each record's ``file``,
    ``offset`` and ``length``.

    Null payloads are treated as empty, and null IDs sort first. A missing URL falls back to the
    record ID, and invalid URL characters are percent-encoded. Rows that match on all three columns
    are written once, extra columns are ignored, and empty input produces no archives. Payloads are
    never truncated or segmented, regardless of size.
    """
    spark = pages.sparkSession
    folder = filesystem.qualify_location(spark, folder)
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    records = _with_record_ids(pages).withColumn("payload_bytes", F.length("payload"))
    headers = materialize(records.drop("payload"))
    total_bytes = headers.select(F.sum("payload_bytes")).first()[0] or 0
    num_archives = max(get_shuffle_partitions(pages), total_bytes // archive_bytes + 1)

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    duplicates = materialize(
        _find_duplicate_payloads(headers.where(col("payload_bytes") >= min_bytes))
    )
    revisits = materialize(_find_revisits(headers, duplicates))
    # Partitioning and sort order are deterministic, so a retried task writes an identical file.
    index = (
        _drop_hot_payload_copies(records, duplicates)
        .repartition(num_archives, "record_id")
        .join(revisits, "record_id", "left")
        .withColumn("payload", when(col("original_id").isNull(), col("payload")))
        .sortWithinPartitions("record_id")
        .mapInArrow(
            partial(_write_archive, folder, timestamp), from_arrow_schema(_INDEX_SCHEMA)
        )
    )
    committing_writer(index).parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (hex
    SHA-1), ``payload_bytes`` and, if ``payloads`` is true, ``payload``. The last two are null for
    revisits. Each task streams one archive at a time. A truncated archive fails the job.
    """
    schema = (
        _RECORDS_SCHEMA
        if payloads
        else _RECORDS_SCHEMA.remove(_RECORDS_SCHEMA.get_field_index("payload"))
    )
    archives = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    reader = partial(_read_archives, schema)
    return archives.select("path").mapInArrow(reader, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload from the response with the same digest.

    Adds ``refers_to``, which is the matched response's page ID for revisits and null for responses.
    If several responses match, the one with the largest page ID is used. Unmatched revisits keep
    their null values.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type") == "revisit"
    originals = (
        records.where(~is_revisit)
        .groupBy("payload_digest")
        .agg(F.max(struct("page_id", *payload_cols)).alias("original"))
    )
    resolved_cols = {name: col("original")[name] for name in payload_cols}
    revisits = lookup(
        records.where(is_revisit), originals, "payload_digest"
    ).withColumns(resolved_cols | {"refers_to": col("original.page_id")})
    return records.where(~is_revisit).unionByName(revisits.drop("original"), True)


def _with_record_ids(pages: DataFrame) -> DataFrame:
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    columns = col("page_id").cast("long"), "url", payload.alias("payload")
    with_digest = pages.select(*columns, sha1(payload).alias("payload_digest"))
    record_key = to_json(struct("page_id", "url", "payload_digest"))
    return with_digest.withColumn("record_id", _name_based_uuid(record_key))


def _name_based_uuid(name: Column) -> Column:
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _find_duplicate_payloads(headers: DataFrame) -> DataFrame:
    """Return each duplicated digest with its original record and ``total_bytes`` of all copies."""
    latest = F.max(struct("page_id", "record_id", "url")).alias("original")
    totals = count("*").alias("copies"), F.sum("payload_bytes").alias("total_bytes")
    original_cols = "original.record_id AS original_id", "original.url AS original_url"
    originals = headers.groupBy("payload_digest").agg(latest, *totals)
    return originals.where("copies > 1").selectExpr(
        "payload_digest", *original_cols, "total_bytes"
    )


def _find_revisits(headers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return ``(record_id, original_id, original_url)`` for the records to write as revisits."""
    copies = lookup(headers, duplicates, "payload_digest").where(
        "record_id != original_id"
    )
    return copies.select("record_id", "original_id", "original_url").distinct()


def _drop_hot_payload_copies(records: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Null out copies of the top duplicate payloads by total size, map-side before any shuffle."""
    hot = duplicates.orderBy(desc("total_bytes"), "payload_digest").limit(
        _MAX_HOT_PAYLOADS
    )
    originals = broadcast(hot.selectExpr("payload_digest", "original_id AS keeper"))
    payload = expr("IF(keeper != record_id, NULL, payload)")
    joined = records.join(originals, "payload_digest", "left")
    return joined.withColumn("payload", payload).drop("keeper")


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[span] for batch in batches for span in chunk_texts(batch["payload"])
    )
    rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_row := next(rows, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    entries = []
    with files.create(f"{folder}/{filename}") as archive:
        for record_id, group in groupby(
            chain([first_row], rows), itemgetter("record_id")
        ):
            record, offset = next(group), archive.tell()
            length = archive.write(
                gzip.compress(_serialize_record(record, date), _GZIP_LEVEL, mtime=0)
            )
            entries.append((filename, record_id, record["page_id"], offset, length))
            if len(entries) == _BATCH_RECORDS:
                yield _build_index_batch(entries)
                entries = []
    if entries:
        yield _build_index_batch(entries)


def _build_index_batch(entries: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(_INDEX_SCHEMA)))


def _serialize_record(record: dict, date: str) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % record["payload_bytes"] + (record["payload"] or b"")
    digest = base64.b32encode(bytes.fromhex(record["payload_digest"])).decode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(record["url"] or record["record_id"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record["original_id"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record['original_id']}>",
            "WARC-Refers-To-Target-URI": _encode_uri(
                record["original_url"] or record["original_id"]
            ),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _encode_uri(url: str) -> str:
    return quote(url, safe=_URI_SAFE_CHARS)


def _read_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for location in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for fields, block in _parse_archive(location):
            if fields.get("warc-type") in ("response", "revisit"):
                rows.append(_record_to_row(fields, block))
                buffered_bytes += len(block)
            if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_archive(location: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    fs, path = files.locate(location)
    with io.BufferedReader(fs.open_input_stream(path, "detect"), 1 << 20) as stream:
        for version in filter(bytes.strip, stream):
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{location}: no record starts at {version[:40]!r}")
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            length = int(fields.get("content-length", -1))
            if length < 0 or len(block := stream.read(length)) < length:
                raise ValueError(f"{location}: a record is cut short")
            yield fields, block


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    row = {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
    }
    if row["record_type"] == "revisit":
        algorithm, _, digest = (
            fields.get("warc-payload-digest", "").lower().partition(":")
        )
        digest = (
            base64.b32decode(digest, casefold=True).hex()
            if len(digest) == 32
            else digest
        )
        return row | {"payload_digest": digest if algorithm == "sha1" else None}
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    digest = hashlib.sha1(payload).hexdigest()
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
