"""Operators tolerate invalid UTF-8 input. The corrupted text is synthetic."""

import pytest
from pyspark.sql import functions as F

from rowtide.llm import queries, warc
from rowtide.llm.chat import build_trees, read_conversations
from rowtide.llm.chat_template import ChatTokenizer
from rowtide.llm.exact_dedup import find_exact_duplicates
from rowtide.llm.fingerprints import checksum, fingerprint_texts
from rowtide.llm.near_dedup import find_near_duplicates
from rowtide.llm.token_files import read_token_files, write_token_files
from rowtide.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from rowtide.llm.toxicity import fit_toxicity, toxicity_score
from rowtide.llm.url_filter import classify_urls
from rowtide.session import work_folder

CORRUPTED = b"http://a.example/caf\xe9 with \xff stray bytes"
REPAIRED = CORRUPTED.decode(errors="replace")


def exact_groups(docs):
    return find_exact_duplicates(docs).select("keep_id")


def near_groups(docs):
    return find_near_duplicates(docs).select("component_id")


def fingerprints(docs):
    return fingerprint_texts(docs, [], own="text").select(checksum(F.col("own")))


def archived_urls(docs):
    pages = docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
    archives = warc.write_archives(pages, work_folder(docs.sparkSession, "archives"))
    return warc.read_archives(archives).select("url")


def judged_paths(docs):
    return classify_urls(docs.toDF("page_id", "url")).select("path", "verdict")


def formatted_chats(docs):
    tokenizer = ChatTokenizer(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    turns = docs.selectExpr("doc_id AS conv_id", "0 AS turn", "text AS role", "text")
    return read_conversations(build_trees(turns, tokenizer), tokenizer).select(
        "formatted"
    )


def first_pieces(docs):
    return (
        queries.build_training_sequences(docs)
        .filter("start = 0")
        .select("ids_crc32", "doc_tokens")
    )


def stored_tokens(docs):
    output_dir = work_folder(docs.sparkSession, "token-files")
    write_token_files(
        docs,
        output_dir,
        DocumentEncoder(resolve_tokenizer_path(queries.WORD_VOCABULARY_FILE), 2),
    )
    return read_token_files(docs.sparkSession, output_dir).select("ids")


def scores(docs):
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "doc_id = 1 AS toxic"))
    return docs.select(toxicity_score(docs.sparkSession, model, F.col("text")))


@pytest.mark.parametrize(
    "operator",
    [
        exact_groups,
        near_groups,
        fingerprints,
        archived_urls,
        judged_paths,
        formatted_chats,
        first_pieces,
        stored_tokens,
        scores,
    ],
)
def test_invalid_utf8_is_read_as_replacement_characters(spark, operator):
    raw_df = spark.createDataFrame(
        [(1, CORRUPTED), (2, REPAIRED.encode())], "doc_id long, raw binary"
    )
    docs = raw_df.select("doc_id", F.col("raw").cast("string").alias("text"))
    first_row, second_row = operator(docs).collect()
    assert first_row == second_row
