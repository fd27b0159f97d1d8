"""Corpus operators with production settings, run over a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`pages` (page_id, url, html). Jobs write their files to a new folder in the shared work directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import (
    exact_dedup,
    mixing,
    near_dedup,
    packing,
    token_files,
    toxicity,
    warc,
)
from rowtide.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from rowtide.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from rowtide.session import apply_default_settings, work_folder

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` with all of its columns."""
    apply_default_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (five-word shingles, Jaccard similarity >= 0.75)."""
    return near_dedup.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, and list the records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, work_folder(spark, "archives"))
    return warc.resolve_revisits(warc.read_archives(archives, with_payloads=False))


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words, with round-robin source weights 3, 1, 2 and max 2 epochs."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_training_mix(read_corpus_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules or the path templates learned from them."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents with EOS id 1 and pack them into sequences of power-of-two lengths."""
    encoder = DocumentEncoder(resolve_tokenizer_path(WORD_VOCABULARY_FILE), end_id=1)
    return packing.pack_documents(docs, encoder, SEQUENCE_LENGTH)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return build_training_sequences(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("ids")


def export_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to binary token files with EOS id 2 and return per-document metadata."""
    encoder = DocumentEncoder(resolve_tokenizer_path(WORD_VOCABULARY_FILE), end_id=2)
    folder = work_folder(spark, "token-files")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, encoder
    )
    return token_files.read_token_files(spark, folder, with_ids=False)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(texts, labels.filter(~is_held_out()))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity.toxicity_score(
        spark, train_toxicity_model(spark, data_dir), F.col("text")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.REJECT_THRESHOLD).cast("int")
    )
