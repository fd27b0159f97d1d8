"""Test lossless WARC round trips and corruption detection. Pages and corruption are synthetic."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from rowtide.llm import warc
from rowtide.llm.warc_format import (
    CorruptRecordError,
    format_record,
    parse_record,
    read_frames,
)
from tests.llm.corpus import LONG_TEXT, collect_sorted_rows

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<x:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
}
RECORD = format_record(FIELDS, b"one\r\n\r\ntwo")

PAGES = [
    (1, None, None),
    (2, "http://a.example/x y\r\nWARC-Type: forged", ""),
    (3, "http://a.example/é", "<p>é𝔘\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, "http://a.example/é", "<p>é𝔘\r\n\r\nWARC/1.1\r\n\r\n"),
    (-4, "http://a.example/long", LONG_TEXT * 3),
    (None, "http://a.example/no-id", "lost"),
    *(
        (n, f"http://b.example/{n}", f"<p>page {n % 300}</p>" * 9)
        for n in range(10, 500)
    ),
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.selectExpr("*", "0 AS payload", "0 AS first_id")


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path, min_bytes):
    archives = warc.write_archives(
        pages(spark, PAGES), str(tmp_path), min_revisit_bytes=min_bytes
    )
    records = warc.read_archives(archives)
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in PAGES
        if page_id is not None
    }
    expected, first_id_by_payload = [], {}
    for page_id, payload in sorted(payloads.items()):
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert (
        sorted(collect_sorted_rows(warc.resolve_revisits(records).drop("url")))
        == expected
    )
    for record in records.filter("record_type = 'response'").collect():
        assert record.payload == payloads[int(record.headers["page-id"])]


def test_archives_roll_over_and_start_with_dictionary_frame(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", f"<p>{LONG_TEXT[n * 99 :][:4000]}")
        for n in range(900)
    ]
    archives = warc.write_archives(
        pages(spark, rows).coalesce(1), str(tmp_path), archive_bytes=1
    )
    assert archives.count() > 2
    assert warc.read_archives(warc.list_archives(spark, str(tmp_path))).count() == len(
        rows
    )
    content = Path(tmp_path, archives.first().name).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    assert (
        zstandard.get_frame_parameters(content[8 + length :]).dict_id
        == dictionary.dict_id()
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    archives = warc.write_archives(pages(spark, []), str(tmp_path))
    assert warc.resolve_revisits(warc.read_archives(archives)).collect() == []


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.1", b"WARC/9", "unknown version"),
        (b"WARC-Type: ", b"WARC Type ", "malformed header line"),
        (b"WARC-Record-ID", b"Other", "missing warc-record-id"),
        (b"T03", b" 03", "malformed warc-date"),
        (b"Length: 10", b"Length: 9", "wrong content-length"),
        (b"two\r\n\r\n", b"two", "wrong content-length"),
        (b"two", b"twO", "wrong warc-block-digest"),
    ],
)
def test_invalid_records_raise_descriptive_errors(old, new, fault):
    assert parse_record(RECORD)[1] == b"one\r\n\r\ntwo"
    with pytest.raises(CorruptRecordError, match=fault):
        parse_record(RECORD.replace(old, new))


def test_reader_supports_uncompressed_dictionary_and_extension_frames():
    samples = [format_record(FIELDS, str(n).encode() * 30) for n in range(200)]
    dictionary = zstandard.train_dictionary(4096, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(RECORD)
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    actual = read_frames(
        io.BytesIO(dictionary_frame + frame + extension_frame + frame), 10_000
    )
    assert [content for _, content in actual] == [RECORD, RECORD]


def test_reader_continues_after_corruption_unless_strict(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid = compress(RECORD)
    frames = [
        valid,
        valid[:-1] + b"?",
        compress(RECORD * 2),
        compress(bytes(10**6)),
        valid,
        valid[:-9],
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames))
    archives = warc.list_archives(spark, str(tmp_path))
    records = warc.read_archives(
        archives, strict=False, max_record_bytes=10_000
    ).orderBy("offset")
    errors = ["corrupt frame", "wrong content-length", "frame too large"]
    assert [row.error for row in records.collect()] == [
        None,
        *errors,
        None,
        "truncated frame",
    ]
    with pytest.raises(Exception, match=f"corrupt frame at byte {len(valid)}"):
        warc.read_archives(archives).collect()
