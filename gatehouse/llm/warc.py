"""Write pages to WARC archives and read them back, tolerating corruption.

Reads and writes use Spark's built-in file sources, so they work on every file system that Spark
supports, and a failed or retried task never produces duplicate records.

A null page is written as an empty payload, and a null URL as ``about:blank``. Control characters
and spaces in URLs are percent-encoded. Payloads are never truncated. Every row produces a record:
among identical payloads, the rows with the smallest id (nulls last) are responses, so duplicating
such a row produces two responses. Empty input gives an archive with no records, and other columns
are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatehouse.llm.columns import to_utf8_bytes
from gatehouse.llm.raw_files import iter_file_chunks, read_raw_lines
from gatehouse.llm.warc_format import (
    GZIP_WBITS,
    Gap,
    Record,
    format_record,
    recover_records,
)
from gatehouse.operators.joins import balanced_join
from gatehouse.plans.storage import Location
from gatehouse.plans.workspace import materialize

MIN_REVISIT_BYTES = 100
PAGE_ID_FIELD = "Page-ID"
GAP_RECORD_TYPE = "gap"

RECORD_SCHEMA = """
    archive string, offset long, length long, record_type string, record_id string,
    refers_to string, target_uri string, fields map<string, string>, payload binary,
    damage string"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_ESCAPES = {code: f"%{code:02X}" for code in [*range(0x21), 0x7F]}
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1024
_PAGE_BATCH_SIZE = 256


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = 20_000,
    compression_level: int = 3,
) -> None:
    """Write one record per page, each in its own gzip member, to a new directory of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated, with duplicates written as revisit
    records. The integer id is stored in the ``Page-ID`` field. Only digests are shuffled to find
    duplicates; pages are shuffled only if there are too many duplicate digests to broadcast.
    """
    hashed_pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        make_valid_utf8(coalesce(url_column, lit("about:blank"))).alias("uri"),
        to_utf8_bytes(html_column).alias("payload"),
        sha2(to_utf8_bytes(html_column), 256).alias("digest"),
    )
    digest_groups = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("pages"))
    )
    duplicate_digests = materialize(digest_groups.where("pages > 1").drop("pages"))
    is_revisit = col("first_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("first_id")
    )
    captures = balanced_join(hashed_pages, duplicate_digests, "digest", "left").select(
        "page_id",
        "uri",
        "digest",
        length("payload").alias("size"),
        when(~is_revisit, col("payload")).alias("payload"),
        _record_id("page_id").alias("record_id"),
        when(is_revisit, _record_id("first_id")).alias("refers_to"),
    )
    compress = partial(_members, captured_at=captured_at, level=compression_level)
    members = captures.mapInArrow(compress, "member binary")
    # The text writer copies bytes verbatim and appends a separator to each row. Every member
    # ends in a zero byte, so that byte is stripped and written back as the separator.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        str(path), "none", lineSep="\0"
    )
    Location(pages.sparkSession, path).change_suffixes(".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the plain or gzipped archives at ``path`` as ``RECORD_SCHEMA`` rows.

    Bytes that fail gzip, header, length or digest validation never fail the job. They become a
    row of type ``gap`` with the reason in ``damage`` and the bytes in ``payload``, and subsequent
    records are recovered. ``offset`` and ``length`` give a row's byte range in its archive; rows
    from inside a gzip member report the range of the whole member.

    Each archive, regardless of size, is streamed by a single task that buffers one member or
    record at a time. A gap of several megabytes is split into consecutive rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return read_raw_lines(spark, path).mapInArrow(
        partial(_records, schema=schema), RECORD_SCHEMA
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Return the gap rows in ``records`` as ``(archive, offset, length, damage, payload)``."""
    gaps = records.where(col("record_type") == GAP_RECORD_TYPE)
    return gaps.select("archive", "offset", "length", "damage", "payload")


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit refers to.

    The struct is null for other record types and when the response is missing.
    """
    responses = records.where("record_type = 'response'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    revisits = records.where("record_type = 'revisit'")
    resolved = balanced_join(
        revisits, responses.dropDuplicates(["refers_to"]), "refers_to", "left"
    )
    return resolved.unionByName(
        records.where("record_type != 'revisit'"), allowMissingColumns=True
    )


def _record_id(id_column: str) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can refer to its response."""
    hex_digest = md5(concat_ws(":", id_column, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-a$4-$5>")


def _members(
    batches: Iterator[pa.RecordBatch], captured_at: str, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PAGE_BATCH_SIZE):
            pages = batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
            members = [
                _gzip_without_trailing_zero(_format_page_record(p, captured_at), level)
                for p in pages
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _format_page_record(page: dict, captured_at: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": page["uri"].translate(_URI_ESCAPES),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _IDENTICAL_PAYLOAD_PROFILE,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        fields, _HTTP_HEADER_TEMPLATE % page["size"] + (page["payload"] or b"")
    )


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    member = zlib.compress(record, level, GZIP_WBITS)
    # The last byte is the high byte of the record size, which is nonzero from 16 MiB up.
    # In that case, append an empty member so there is still a trailing zero to strip.
    padding = zlib.compress(b"", level, GZIP_WBITS) if member[-1] else b""
    return (member + padding)[:-1]


def _records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, chunks in iter_file_chunks(batches):
        for item in recover_records(chunks):
            rows.append(_row(archive, item))
            buffered_bytes += len(rows[-1]["payload"]) + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _row(archive: str, item: Record | Gap) -> dict:
    location = {"archive": archive, "offset": item.offset, "length": item.length}
    if isinstance(item, Gap):
        return location | {
            "record_type": GAP_RECORD_TYPE,
            "payload": item.content,
            "damage": item.reason,
        }
    return location | {
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "refers_to": item.fields.get("warc-refers-to"),
        "target_uri": item.fields.get("warc-target-uri"),
        "fields": item.fields,
        "payload": item.payload,
    }
