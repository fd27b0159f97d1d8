"""Message templates rendered with Spark column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A template string with `{name}` placeholders and fallback text for null values."""

    text: str
    null_text: str

    def render(self, values: Mapping[str, Column]) -> Column:
        """Substitute the placeholders. Values are inserted verbatim, without escaping."""
        parts = []
        for literal, name, format_spec, conversion in Formatter().parse(self.text):
            parts.append(F.lit(literal))
            if name is None:
                continue
            if name not in values or format_spec or conversion:
                raise ValueError(
                    f"placeholder {name!r} must be a bare name among {list(values)}"
                )
            parts.append(F.coalesce(values[name].cast("string"), F.lit(self.null_text)))
        return F.concat(*parts)


def replace_newlines(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.translate(text, "\r\n", "  ")
