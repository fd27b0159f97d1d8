"""Write web pages to Zstandard WARC archives and read those archives record by record."""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import task_files, warc_format
from rowtide.llm.identity import deduplicate_by_id
from rowtide.llm.sieve import BloomFilteredKeySet
from rowtide.llm.texts import sanitize_text
from rowtide.llm.warc_format import CorruptRecordError
from rowtide.llm.workers import map_rows
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize
from rowtide.sinks.files import Folder

ARCHIVE_BYTES = 256 * 1024 * 1024
SAMPLE_BYTES = 1024 * 1024
MAX_RECORD_BYTES = 1024 * 1024 * 1024

# The standard WARC profile for a revisit whose payload matches an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "archive string, offset bigint, error string, record_type string, record_id string, "
    "refers_to_id string, url string, payload_bytes bigint, payload_digest string, "
    "headers map<string,string>"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder and return its manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes
    the response record and the others become revisit records. Responses are written from their
    input partition, without a shuffle. Null HTML becomes an empty payload and a null URL becomes
    `about:blank`. Characters not allowed in a header are percent-encoded, while payload bytes are
    preserved even if they are not valid UTF-8. Rows with a null ID are dropped, and for duplicate
    IDs the row with the greatest `html` value is kept.
    """
    spark = pages.sparkSession
    uri = Folder(spark, folder).uri
    crawl_id = uuid.uuid4()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    columns = (
        F.col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        payload,
    )
    captures = deduplicate_by_id(pages.select(*columns), "page_id", "payload")
    revisits = _find_revisits(captures, min_revisit_bytes)
    revisit_candidates, responses = BloomFilteredKeySet(
        revisits.select("page_id")
    ).split(captures, "page_id")
    tagged_captures = revisit_candidates.join(revisits, "page_id", "left").unionByName(
        responses, True
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        records = (_format_page_record(row, crawl_id, warc_date) for row in rows)
        while samples := _take_dictionary_samples(records):
            yield _write_archive(samples, records, uri, archive_bytes)

    archives = map_rows(
        tagged_captures,
        write_partition,
        "name string, n_records bigint, n_bytes bigint",
    )
    task_files.write_manifest(archives, folder)
    return task_files.read_manifest(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each archive's `path` in a folder with no manifest, such as crawler output."""
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select("path")


def read_archives(
    archives: DataFrame,
    *,
    with_payloads: bool = True,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives (`path`) into one row per record. Each archive is streamed by one task.

    Frame checksums, header fields, lengths and digests are all validated. Corrupt data fails the
    job if `strict` is set; otherwise it produces a row with `archive`, `offset` and `error`, and
    reading resumes at the next frame. Revisit records have no payload; see `resolve_revisits`.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for record in _read_archive(row["path"], max_record_bytes):
                if strict and "error" in record:
                    raise CorruptRecordError(
                        "{error} at byte {offset} of {archive}".format(**record)
                    )
                yield record

    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payloads else _RECORD_SCHEMA
    paths = archives.select("path").dropna()
    return map_rows(
        task_files.repartition_by_path(paths), read_partition, schema, batch_rows=1024
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with the size and digest of its resolved payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (the
    page ID of a revisit's response) and `url`. If a revisit's response is missing, its payload
    size, digest and `refers_to` are null.
    """
    page_id = F.col("headers")["page-id"].try_cast("bigint").alias("page_id")
    payload_columns = ["payload_bytes", "payload_digest"]
    captures = records.filter(F.col("record_type").isin("response", "revisit")).select(
        page_id, *payload_columns, "record_type", "record_id", "refers_to_id", "url"
    )
    captures = materialize(captures, "captures")
    responses = captures.filter(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = captures.filter(F.col("record_type") == "revisit").drop(*payload_columns)
    resolved = revisits.join(originals, "refers_to_id", "left").unionByName(
        responses, True
    )
    return resolved.select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate the payload of an original page, returned as `first_id`.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible = captures.filter(F.length("payload") >= min_bytes)
    digests = eligible.select(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    digests = materialize(digests, "payload-digests")
    first_ids = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    duplicates = lookup_join(
        digests, first_ids, ["digest"], "inner", F.col("page_id") > F.col("first_id")
    )
    return materialize(duplicates.select("page_id", "first_id"), "revisits")


def _format_page_record(page: dict, crawl_id: uuid.UUID, warc_date: str) -> bytes:
    payload = page["payload"]
    is_response = page["first_id"] is None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid5(crawl_id, str(page['page_id'])).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_response:
        return warc_format.format_record(fields, http_headers + payload)
    fields["WARC-Profile"] = IDENTICAL_PAYLOAD
    fields["WARC-Refers-To"] = f"<{uuid.uuid5(crawl_id, str(page['first_id'])).urn}>"
    return warc_format.format_record(fields, http_headers)


def _take_dictionary_samples(records: Iterator[bytes]) -> list[bytes]:
    """Take an archive's first records as training samples for its compression dictionary."""
    samples, n_bytes = [], 0
    while n_bytes < SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    return samples


def _write_archive(
    samples: list[bytes], remaining: Iterator[bytes], folder: str, target_bytes: int
) -> dict:
    name = f"{task_files.unique_file_name()}.warc.zst"
    n_records = 0
    dictionary_frame, compressor = warc_format.start_archive(samples)
    with task_files.create_file(f"{folder}/{name}") as archive:
        archive.write(dictionary_frame)
        for record in chain(samples, remaining):
            archive.write(compressor.compress(record))
            n_records += 1
            if n_records >= len(samples) and archive.tell() >= target_bytes:
                break
        return {"name": name, "n_records": n_records, "n_bytes": archive.tell()}


def _read_archive(path: str, max_record_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(task_files.open_file(path), 4 * 1024 * 1024) as stream:
        for offset, frame in warc_format.read_frames(stream, max_record_bytes):
            yield {"archive": path, "offset": offset} | _parse_frame(frame)


def _parse_frame(frame: bytes | CorruptRecordError) -> dict:
    if isinstance(frame, CorruptRecordError):
        return {"error": str(frame)}
    try:
        fields, payload = warc_format.parse_record(frame)
    except CorruptRecordError as error:
        return {"error": str(error)}
    record = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "headers": fields,
    }
    if fields["warc-type"] == "revisit":
        return record
    digest = warc_format.sha1_base32(payload)
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "payload": payload,
    }
