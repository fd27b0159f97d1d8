"""The `.warc.zst` binary format: an optional dictionary frame, then one frame per record.

This follows WARC 1.1 (ISO 28500) and the IIPC's "Zstandard Compression for WARC Files 1.0".
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import BinaryIO

import zstandard

# Magic numbers for a Zstandard frame and for the skippable frame that holds a dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

DICTIONARY_BYTES = 64 * 1024

_DOUBLE_CRLF = b"\r\n\r\n"
_READ_CHUNK_BYTES = 4096
_FIELD_NAME_PATTERN = re.compile(r"[!-9;-~]+")
_DATE_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z")


class CorruptRecordError(ValueError):
    """Raised when a frame or the record it contains is invalid."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest that WARC archives use to identify a payload."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's length and digest."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in {**fields, **block_fields}.items()),
    ]
    return b"".join(("\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate exactly one record and return its header fields (lowercase names) and payload."""
    header, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise CorruptRecordError("unknown version")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if not colon or not _FIELD_NAME_PATTERN.fullmatch(name):
            raise CorruptRecordError("malformed header line")
        fields[name.lower()] = value.strip(" \t")
    for name in REQUIRED_FIELDS:
        if not fields.get(name):
            raise CorruptRecordError(f"missing {name}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise CorruptRecordError("malformed warc-date")
    block = body.removesuffix(_DOUBLE_CRLF)
    if len(block) == len(body) or fields["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise CorruptRecordError("wrong content-length")
    _check_digest(fields, "warc-block-digest", block)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, declared_digest = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if declared_digest.rstrip("=") not in encoded_digests:
            raise CorruptRecordError(f"wrong {name}")


def start_archive(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on `samples` and return the dictionary frame and a compressor.

    With too few samples, the frame is empty and the compressor uses no dictionary.
    """
    with suppress(zstandard.ZstdError):
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=256, d=8
        )
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        frame = DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed
        return frame, zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        )
    return b"", zstandard.ZstdCompressor(write_checksum=True)


def read_frames(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | CorruptRecordError]]:
    """Yield each frame's offset and its content or error. After an error, scan for the next frame."""
    decoder = zstandard.ZstdDecompressor()
    offset = 0
    size = stream.seek(0, 2)
    while offset < size:
        stream.seek(offset)
        magic = stream.read(4)
        length = int.from_bytes(stream.read(4), "little")
        try:
            if magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == 5:
                if (end := offset + 8 + length) > size:
                    raise CorruptRecordError("truncated frame")
                if offset == 0 and magic == DICTIONARY_MAGIC:
                    decoder = _load_dictionary(stream, length, max_bytes)
            else:
                content, end = _decode_frame(stream, offset, decoder, max_bytes)
                yield offset, content
        except CorruptRecordError as error:
            yield offset, error
            end = _find_frame(stream, offset + 1, size)
        offset = end


def _load_dictionary(
    stream: BinaryIO, length: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if length > max_bytes:
        raise CorruptRecordError("frame too large")
    dict_data = stream.read(length)
    if dict_data.startswith(FRAME_MAGIC):
        dict_data, _ = _decode_frame(stream, 8, zstandard.ZstdDecompressor(), max_bytes)
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_data))
    except zstandard.ZstdError as error:
        raise CorruptRecordError("unusable dictionary") from error


def _decode_frame(
    stream: BinaryIO, offset: int, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at `offset` and return its content and end offset."""
    stream.seek(offset)
    frame_decoder = decoder.decompressobj()
    content = bytearray()
    while not frame_decoder.eof:
        if not (chunk := stream.read(_READ_CHUNK_BYTES)):
            raise CorruptRecordError("truncated frame")
        try:
            content += frame_decoder.decompress(chunk)
        except zstandard.ZstdError as error:
            raise CorruptRecordError("corrupt frame") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("frame too large")
    return bytes(content), stream.tell() - len(frame_decoder.unused_data)


def _find_frame(stream: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, _READ_CHUNK_BYTES):
        stream.seek(offset)
        if (
            index := stream.read(_READ_CHUNK_BYTES + len(FRAME_MAGIC) - 1).find(
                FRAME_MAGIC
            )
        ) >= 0:
            return offset + index
    return size
