"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession

LONG_TEXT = " ".join(f"long{i}" for i in range(60_000))

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "Two words", "b"),
    (4, "Two words", "b"),
    (5, "two\nWORDS ", "b"),
    (6, "a first text under one id", None),
    (6, "the second text under one id", None),
    (None, "a text without an id", "a"),
    (-7, "Ünï cödé 𝔘 é <|endoftext|> \x00", "é"),
    (2**62, LONG_TEXT, "a"),
    (9, "x" * 200_000, "a"),
]

# Expected texts for operators that deduplicate these rows to one text per id.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, _ in EDGE_CASE_ROWS if doc_id is not None
}

CONFLICTING_COLUMN_NAMES = (
    "kept",
    "size",
    "score",
    "start",
    "length",
    "row",
    "count",
    "digest",
    "draw",
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of (id, text[, source]) rows plus columns that clash with operator columns."""
    padded_rows = [
        (*row, "web")[:3] for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    docs = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, source string"
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words with a negligible chance of duplicates."""
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def fetch_sql_rows(query: str, **tables: DataFrame) -> list[tuple]:
    """Query the given DataFrames with DuckDB and return rows in `collect_sorted_rows` order."""
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        return sorted(conn.sql(query).fetchall(), key=repr)
