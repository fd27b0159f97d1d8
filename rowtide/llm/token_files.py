"""Store token ids in flat binary files that a training job can memory-map.

A shard stores consecutive documents in three headerless little-endian files:

- `NAME.bin`: all token ids, as unsigned integers of `id_bytes` bytes;
- `NAME.idx`: unsigned 64-bit token offsets of each document and of the end of the shard;
- `NAME.docs`: the signed 64-bit document ids.

The Parquet table `manifest` lists each shard with its `base`, the token count of earlier shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import task_files
from rowtide.llm.identity import prepare_texts
from rowtide.llm.tokens import ENCODE_BATCH_BYTES, DocumentEncoder
from rowtide.llm.workers import map_batches, map_rows, iter_slices
from rowtide.operators.ordered import apply_sliced_window, sum_before
from rowtide.session import materialize
from rowtide.sinks.files import Folder

SHARD_TOKENS = 2**28

_SHARD_SCHEMA = (
    "name string, first_doc_id bigint, n_docs bigint, n_tokens bigint, id_bytes bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_DOCUMENTS_PER_READ = 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize documents (`doc_id`, `text`) into shards in a new folder, in ascending id order.

    A task rolls over to a new shard once the current one reaches `shard_tokens`. Null or empty
    text encodes to just the EOS token. Rows with a null id are dropped, and duplicate ids keep
    the lexicographically greatest text.
    """
    spark = docs.sparkSession
    uri = Folder(spark, folder).uri
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_slices(batch, ENCODE_BATCH_BYTES)
        )
        for first_chunk in chunks:
            shard = _write_shard(
                first_chunk, chunks, uri, broadcast_encoder.value, shard_tokens
            )
            yield pa.RecordBatch.from_pylist([shard])

    sorted_docs = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shards = materialize(
        map_batches(sorted_docs, write_partition, _SHARD_SCHEMA), "token-shards"
    )
    manifest = apply_sliced_window(
        shards, [], ["first_doc_id"], base=sum_before(F.col("n_tokens"))
    )
    task_files.write_manifest(manifest, folder)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's global token offset. The checksum is computed over the ids as
    little-endian 32-bit integers, so it does not depend on the stored integer width.
    """

    def read_partition(shards: Iterator[dict]) -> Iterator[dict]:
        return chain.from_iterable(map(_read_shard, shards))

    shards = task_files.repartition_by_path(task_files.read_manifest(spark, folder))
    schema = f"{_DOCUMENT_SCHEMA}, ids array<bigint>" if with_ids else _DOCUMENT_SCHEMA
    return map_rows(shards, read_partition, schema, _DOCUMENTS_PER_READ)


def _write_shard(
    first_chunk: pa.RecordBatch,
    remaining_chunks: Iterator[pa.RecordBatch],
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int,
) -> dict:
    """Write chunks until the shard is full or the input ends, and return its manifest row."""
    name = task_files.unique_file_name()
    n_docs = 0
    n_tokens = 0
    with (
        task_files.create_file(f"{folder}/{name}.bin") as ids_file,
        task_files.create_file(f"{folder}/{name}.idx") as offsets_file,
        task_files.create_file(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(bytes(8))
        for docs in chain([first_chunk], remaining_chunks):
            ids, offsets = encoder.encode(docs["text"])
            ids_file.write(ids.tobytes())
            offsets_file.write((n_tokens + offsets[1:]).astype("<u8").tobytes())
            docs_file.write(docs["doc_id"].to_numpy().astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(docs), n_tokens + len(ids)
            if n_tokens >= shard_tokens:
                break
    return {
        "name": name,
        "first_doc_id": first_chunk["doc_id"][0].as_py(),
        "n_docs": n_docs,
        "n_tokens": n_tokens,
        "id_bytes": encoder.dtype.itemsize,
    }


def _read_shard(shard: dict) -> Iterator[dict]:
    path = shard["path"]
    n_docs = shard["n_docs"]
    id_bytes = shard["id_bytes"]
    with (
        task_files.open_file(f"{path}.bin") as ids_file,
        task_files.open_file(f"{path}.idx") as offsets_file,
        task_files.open_file(f"{path}.docs") as docs_file,
    ):
        sizes = ids_file.size(), offsets_file.size(), docs_file.size()
        if sizes != (id_bytes * shard["n_tokens"], 8 * n_docs + 8, 8 * n_docs):
            raise ValueError(
                f"the files of {path} do not have the sizes that the manifest states"
            )
        for batch_start in range(0, n_docs, _DOCUMENTS_PER_READ):
            batch_end = min(n_docs, batch_start + _DOCUMENTS_PER_READ)
            doc_ids = _read_array_slice(
                docs_file, "<i8", batch_start, batch_end
            ).tolist()
            offsets = _read_array_slice(
                offsets_file, "<u8", batch_start, batch_end + 1
            ).tolist()
            batch_tokens = _read_array_slice(
                ids_file, f"<u{id_bytes}", offsets[0], offsets[-1]
            )
            for doc_id, (start, end) in zip(doc_ids, pairwise(offsets), strict=True):
                ids = batch_tokens[start - offsets[0] : end - offsets[0]]
                yield {
                    "doc_id": doc_id,
                    "start": shard["base"] + start,
                    "n_tokens": len(ids),
                    "ids_crc32": zlib.crc32(ids.astype("<u4")),
                    "ids": ids.astype(np.int64),
                }


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, end: int
) -> np.ndarray:
    """Read elements `[start, end)` from a file of integers. Zero-copy for memory-mapped files."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer((end - start) * itemsize), dtype)
