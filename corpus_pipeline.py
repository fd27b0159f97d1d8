"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last preserve the input columns. Null text is treated as empty, and empty input
produces empty output. From the second stage on, document ids are unique: rows with a null id are
dropped, and duplicate ids resolve to the row whose text sorts last. The mixing stage can
reintroduce duplicate ids by upsampling.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import exact_dedup, mixing, near_dedup, queries, toxicity
from rowtide.llm.stages import StageCheckpoints
from rowtide.session import build_session, work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled data in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, preferring longest text, then lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample or truncate documents to meet each source's target share of words."""
    mixed_df = mixing.apply_mix(docs, queries.plan_training_mix(docs))
    if "n_chars" not in mixed_df.columns:
        return mixed_df
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all mixed documents, including upsampled copies, and pack them into sequences."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing after each stage.

    Checkpoints are written to `output`, which defaults to a new directory in shared storage.
    Reusing a previous run's `output` resumes after its last completed stage, so use a new
    directory whenever the documents or configuration change.
    """
    checkpoints = StageCheckpoints(
        spark, output or work_folder(spark, "corpus"), sf_dir
    )
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoints.obtain(name, partial(stage, spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn documents into training sequences, or continue an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args(arguments)
    sequences_df = run(build_session("corpus-pipeline"), args.data_dir, args.output)
    sequences_df.groupBy("length").count().orderBy("length").show()


if __name__ == "__main__":
    main()
