"""Test encoding, packing and token files against the reference tokenizer run on full texts."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import task_files
from rowtide.llm.packing import pack_documents
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from rowtide.session import setting
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
FRAGMENTS = [*" \n\x0b\x1c\x85\xa0́ Σİ'<|>", "'s", "ab", "12", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


def make_encoder(end_id, tokenizer_file=WORD_TOKENIZER_FILE):
    return DocumentEncoder(resolve_tokenizer_path(tokenizer_file), end_id)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    return lambda text, end_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def compute_crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = make_encoder(1, name)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None, max_examples=300)
    @given(st.lists(TEXTS | st.none(), min_size=1, max_size=4))
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_token_ids_match()


def test_packing_splits_documents_into_power_of_two_chunks(spark, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "a " * n) for n in (1, 2, 2046, 2047, 2048, 4999)),
    ]
    chunks = (
        pack_documents(documents(spark, rows), make_encoder(1))
        .orderBy("sequence_id")
        .collect()
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids, start = plain_ids(text, 1), 0
        while start < len(ids):
            chunk = ids[start:][: min(2048, 1 << (len(ids) - start).bit_length() - 1)]
            chunk_bytes = np.array(chunk, "<u2").tobytes()
            expected[
                doc_id,
                start,
                len(chunk),
                compute_crc32(chunk),
                len(ids),
                0,
                chunk_bytes,
            ] += 1
            start += len(chunk)
    assert (
        Counter((*chunk[:5], chunk.offset, bytes(chunk.ids)) for chunk in chunks)
        == expected
    )
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        chunk.length for chunk in chunks
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), make_encoder(1), max_length=1000)


@pytest.mark.parametrize("end_id, dtype", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_tokens_in_doc_id_order(
    spark, tmp_path, plain_ids, end_id, dtype
):
    extra_texts = {n: f"text number {n}" for n in range(3000, 100, -1)}
    docs = documents(spark, [*EDGE_CASE_ROWS, *extra_texts.items()])
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", str(end_id == 2)
    ):
        write_token_files(docs, str(tmp_path), make_encoder(end_id))
    (tmp_path / "shard-of-a-lost-attempt.bin").write_bytes(b"made up")
    encoded = {
        doc_id: plain_ids(text, end_id)
        for doc_id, text in sorted((EDGE_CASE_TEXTS | extra_texts).items())
    }
    offsets = accumulate(map(len, encoded.values()), initial=0)
    docs_with_offsets = zip(encoded.items(), offsets, strict=False)
    expected = [
        (doc_id, start, len(ids), compute_crc32(ids), ids)
        for (doc_id, ids), start in docs_with_offsets
    ]
    assert sorted(read_token_files(spark, str(tmp_path)).collect()) == expected

    shards = task_files.read_manifest(spark, str(tmp_path)).orderBy("base").collect()
    memmaps = [
        np.memmap(tmp_path / f"{shard.name}.bin", dtype, "r") for shard in shards
    ]
    assert np.concatenate(memmaps).tolist() == [
        token_id for ids in encoded.values() for token_id in ids
    ]


def test_truncated_token_file_raises(spark, tmp_path):
    write_token_files(
        documents(spark, {1: "some words"}), str(tmp_path), make_encoder(2)
    )
    next(tmp_path.glob("*.bin")).write_bytes(b"\0\0")
    with pytest.raises(Exception, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), make_encoder(2))
    assert read_token_files(spark, str(tmp_path)).collect() == []
