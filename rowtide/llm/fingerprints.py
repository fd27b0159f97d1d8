"""Homomorphic fingerprints over the multiset of paragraphs in a text.

A paragraph is a non-empty segment between line feeds. SHAKE-128 expands each one into a wide
vector, and the fingerprint is the lane-wise sum of these vectors modulo a power of two. It is
therefore independent of paragraph order and can be updated incrementally: inserting or deleting a
paragraph adds or subtracts its vector, without the rest of the text. A fingerprint is a struct of:

- `lanes`: 1,024 uniform lanes modulo 2**16 (LtHash; Lewi et al., 2019), used to test equality;
- `tally`: 128 lanes modulo 2**32, to which each paragraph adds plus or minus the square root of
  its length. The inner product of two tallies estimates the number of bytes in shared paragraphs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowtide.llm.texts import sanitize_text
from rowtide.llm.workers import map_slices

N_LANES = 1024
N_COUNTERS = 128

_FINGERPRINT_SCHEMA = "lanes binary, tally array<int>"
_PARAGRAPHS_PER_BATCH = 1024


def fingerprint_texts(
    df: DataFrame, keep_cols: Sequence[str], **texts: Column | str
) -> DataFrame:
    """Return `keep_cols` followed by a fingerprint column for each named text expression.

    Produces one output row per input row, without a shuffle. A text that is null or has no
    paragraphs gets the zero fingerprint.
    """
    text_cols = [_to_utf8_bytes(text).alias(name) for name, text in texts.items()]
    names = list(texts)

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        cached_hash = lru_cache(maxsize=None)(
            lambda text: _multiset_hash(_count_paragraphs(text))
        )
        fingerprints = [
            _to_struct_array(list(map(cached_hash, batch[name].to_pylist())))
            for name in names
        ]
        return [*batch.columns[: len(keep_cols)], *fingerprints]

    return map_slices(
        df.select(*keep_cols, *text_cols),
        fingerprint_batch,
        _build_output_schema(df, keep_cols, names),
    )


def update_fingerprints(
    df: DataFrame,
    keep_cols: Sequence[str],
    *,
    removed: Column | str,
    added: Column | str,
) -> DataFrame:
    """Return `keep_cols` and each row's `fingerprint`, incrementally updated for a document edit.

    `removed` and `added` are texts containing the changed paragraphs; the full document is not
    required. A null text means no paragraphs, and a null fingerprint means an empty document.
    """

    def apply_edit(
        previous: dict | None, removed_text: bytes, added_text: bytes
    ) -> tuple:
        delta = _count_paragraphs(added_text)
        delta.subtract(_count_paragraphs(removed_text))
        lanes, tally = _multiset_hash(delta)
        if previous:
            lanes += np.frombuffer(previous["lanes"], "<u2")
            tally += np.array(previous["tally"], np.int32)
        return lanes, tally

    def update_batch(batch: pa.RecordBatch) -> list:
        edits = (column.to_pylist() for column in batch.columns[-1].flatten())
        return [*batch.columns[:-1], _to_struct_array(list(map(apply_edit, *edits)))]

    edit = F.struct(
        "fingerprint",
        _to_utf8_bytes(removed).alias("gone"),
        _to_utf8_bytes(added).alias("new"),
    )
    edits = df.select(*keep_cols, edit.alias("fingerprint"))
    return map_slices(
        edits, update_batch, _build_output_schema(df, keep_cols, ["fingerprint"])
    )


def checksum(fingerprint: Column) -> Column:
    """Return a 64-character hex digest of a fingerprint, for use as a grouping or join key."""
    return F.sha2(fingerprint["lanes"], 256)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction (0 to 1) of two texts' bytes that belong to shared paragraphs.

    Computes the Tanimoto coefficient of the tallies, with a standard error of at most about 0.06.
    Equal fingerprints return exactly 1.
    """

    def sum_terms(term_fn) -> Column:
        terms = F.zip_with(
            *(fp["tally"].cast("array<double>") for fp in (left, right)), term_fn
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    ratio = F.try_divide(
        sum_terms(lambda a, b: a * b), sum_terms(lambda a, b: a * a + b * b - a * b)
    )
    return F.when(left["lanes"] == right["lanes"], 1.0).otherwise(
        F.greatest(ratio, F.lit(0.0))
    )


def _to_utf8_bytes(text: Column | str) -> Column:
    return sanitize_text(text).cast("binary")


def _build_output_schema(
    df: DataFrame, keep_cols: Sequence[str], names: Sequence[str]
) -> StructType:
    fingerprint_fields = [
        StructField(name, StructType.fromDDL(_FINGERPRINT_SCHEMA)) for name in names
    ]
    return StructType([*df.select(*keep_cols).schema, *fingerprint_fields])


def _count_paragraphs(text: bytes) -> Counter:
    return Counter(filter(None, text.split(b"\n")))


def _multiset_hash(
    paragraph_counts: Mapping[bytes, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the paragraph vectors, weighted by their counts. Counts may be negative."""
    lanes = np.zeros(N_LANES, "<u2")
    tally = np.zeros(N_COUNTERS, np.int64)
    digest_size = 2 * N_LANES + N_COUNTERS // 8
    for batch in batched(paragraph_counts, _PARAGRAPHS_PER_BATCH):
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(digest_size) for paragraph in batch
        )
        vectors = np.frombuffer(digests, np.uint8).reshape(len(batch), digest_size)
        counts = np.array([paragraph_counts[paragraph] for paragraph in batch])
        lane_values = vectors[:, : 2 * N_LANES].view("<u2")
        lanes += (lane_values * counts.astype(np.uint16)[:, None]).sum(
            axis=0, dtype=np.uint16
        )
        signs = 2 * np.unpackbits(vectors[:, 2 * N_LANES :], axis=1).view(np.int8) - 1
        sqrt_lengths = np.rint(np.sqrt([len(paragraph) for paragraph in batch])).astype(
            np.int64
        )
        tally += (counts * sqrt_lengths) @ signs
    return lanes, tally.astype(np.int32)


def _to_struct_array(
    fingerprints: Sequence[tuple[np.ndarray, np.ndarray]],
) -> pa.StructArray:
    lanes = pa.array([lanes.tobytes() for lanes, _ in fingerprints], pa.binary())
    tallies = pa.array([tally for _, tally in fingerprints], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays([lanes, tallies], ["lanes", "tally"])
