"""Sequence packing by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

A 5,000-token document is split into chunks of 2048, 2048, 512, 256, 128 and 8 tokens. Each chunk
is a separate training sequence, and chunks of the same length form a bucket from which batches are
sampled. No padding is needed, no tokens are dropped, and no sequence crosses a document boundary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.texts import sanitize_text
from rowtide.llm.tokens import ENCODE_BATCH_BYTES, DocumentEncoder
from rowtide.llm.workers import map_batches, iter_slices
from rowtide.operators.ordered import apply_sliced_window, sum_before
from rowtide.session import work_folder

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids_crc32 bigint, ids binary, "
    "task bigint, rank bigint, length bigint"
)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    max_length: int = 2048,
    output_dir: str | None = None,
) -> DataFrame:
    """Split documents (`doc_id`, `text`) into token sequences, write them and read them back.

    The output is partitioned by length, and tokens are never shuffled. A null or empty text yields
    only the end-of-document token. Every row is packed, including rows with a null id and each
    occurrence of a duplicate row, which is how a mix upsamples a document. See `read_sequences`
    for the output schema.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = docs.sparkSession
    output_dir = output_dir or work_folder(spark, "sequences")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_partition_documents(batches, broadcast_encoder.value, max_length)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    map_batches(texts, split_partition, _PIECE_SCHEMA).write.partitionBy(
        "length"
    ).parquet(f"{output_dir}/buckets")
    counts = _read_pieces(spark, output_dir).groupBy("length", "task").count()
    base_offsets = apply_sliced_window(
        counts, [], ["length", "task"], base=sum_before(F.col("count"))
    )
    base_offsets.write.parquet(f"{output_dir}/bases")
    return read_sequences(spark, output_dir)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored chunk. Filtering on `length` prunes the other partitions.

    `start` is the chunk's token offset in its document, and `doc_tokens` is the document's token
    count. `sequence_id` is contiguous from 0, ordered by bucket, and `offset` within the sequence
    is always 0. `ids` holds token ids as little-endian integers of the encoder's width;
    `ids_crc32` is computed over their 32-bit representation.
    """
    base_offsets = spark.read.parquet(f"{path}/bases")
    chunks = _read_pieces(spark, path).join(base_offsets, ["length", "task"])
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("base") + F.col("rank")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        "ids",
    )


def split_power_of_two(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each power-of-two chunk, in token order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(powers, len(sizes)), counts.reshape(-1))
    return np.repeat(np.arange(len(sizes)), counts.sum(axis=1)), lengths


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_PIECE_SCHEMA).parquet(f"{path}/buckets")


def _split_partition_documents(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk a partition's documents, ranking each chunk among those of its length."""
    counts_by_length: dict[int, int] = {}
    for docs in (
        part for batch in batches for part in iter_slices(batch, ENCODE_BATCH_BYTES)
    ):
        token_ids, doc_offsets = encoder.encode(docs["text"])
        sizes = np.diff(doc_offsets)
        doc_indices, lengths = split_power_of_two(sizes, max_length)
        chunk_offsets = lengths_to_offsets(lengths)
        chunks = [
            token_ids[start:end] for start, end in pairwise(chunk_offsets.tolist())
        ]
        ranks = np.empty(len(lengths), np.int64)
        for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
            ranks[lengths == length] = counts_by_length.setdefault(
                length, 0
            ) + np.arange(count)
            counts_by_length[length] += count
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
                "doc_tokens": sizes[doc_indices],
                "ids_crc32": [zlib.crc32(chunk.astype("<u4")) for chunk in chunks],
                "ids": [chunk.tobytes() for chunk in chunks],
                "task": np.full(len(lengths), TaskContext.get().partitionId()),
                "rank": ranks,
                "length": lengths,
            }
        )
