"""Text column sanitization shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: Column | str) -> Column:
    """Cast to string, replacing nulls with an empty string and invalid UTF-8 with U+FFFD.

    Spark and Parquet do not validate UTF-8, and crawled text contains invalid bytes.
    """
    text_col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text_col.cast("string")), F.lit(""))
