"""Deduplication by id, for operators whose results reference rows by a unique id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.sieve import BloomFilteredKeySet
from rowtide.llm.texts import sanitize_text
from rowtide.session import materialize


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per `key`.

    Rows with a null key are dropped. For duplicate keys, the row with the maximum `order_by` value
    is kept, with ties broken deterministically. Only those rows are shuffled.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    duplicate_keys = (
        valid_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return valid_df
    candidates, unique_df = BloomFilteredKeySet(
        materialize(duplicate_keys, "repeated-ids")
    ).split(valid_df, key)
    row = F.struct(*(f"`{name.replace('`', '``')}`" for name in df.columns))
    deduped_df = candidates.groupBy(key).agg(
        F.max_by(row, F.struct(order_by, row.cast("string"))).alias("_")
    )
    return unique_df.union(deduped_df.select("_.*"))


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return one `text` per `doc_id` by applying `sanitize_text` and `deduplicate_by_id`."""
    text = sanitize_text("text").alias("text")
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("bigint"), text))
