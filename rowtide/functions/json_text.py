"""Strict JSON parsing on top of `from_json`.

`from_json` stops after the first value and ignores trailing content. To detect this, the input is
wrapped in a two-element array with a sentinel as the second element. The sentinel is parsed in
that position only if the input is exactly one value, so a single pass both parses and validates a
message. Wrapper field names are randomized per query plan so that messages cannot spoof them.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"


class _JsonWrapper:
    """Wraps input text in a JSON object with unpredictable field names."""

    def __init__(self) -> None:
        self._items, self._error, self.end = (
            f"_{secrets.token_hex(8)}" for _ in range(3)
        )
        self.end_mark = f'{{"{self.end}":true}}'

    def read(
        self,
        text: Column,
        item_type: DataType,
        extract: Callable[[Column, Column], Column],
    ) -> Column:
        """Parse `text` and call `extract(value, sentinel)`; the sentinel is null on parse error."""
        wrapped = F.concat(
            F.lit(f'{{"{self._items}":['), text, F.lit(f",{self.end_mark}]}}")
        )
        schema = (
            StructType()
            .add(self._items, ArrayType(item_type))
            .add(self._error, StringType())
        )
        parsed = F.from_json(
            wrapped,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": self._error},
        )

        def unwrap(wrapper: Column) -> Column:
            items = wrapper[self._items]
            is_valid = F.isnull(wrapper[self._error]) & (F.size(items) == 2)
            return extract(F.get(items, 0), F.when(is_valid, F.get(items, 1)))

        # Bind the parse result to a lambda variable via a one-element array to evaluate it once.
        return F.get(F.transform(F.array(parsed), unwrap), 0)


def _extract_single_value(text: Column, prefix: str) -> Column:
    """Extract the sole JSON value in `text` if it starts with `prefix`. Strings are unquoted."""
    wrapper = _JsonWrapper()
    value = wrapper.read(
        text,
        StringType(),
        lambda item, sentinel: F.when(sentinel == wrapper.end_mark, item),
    )
    return F.when(F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit(prefix)), value)


def _iter_nested_fields(schema: StructType) -> Iterator[StructField]:
    for field in schema:
        yield field
        if isinstance(field.dataType, StructType):
            yield from _iter_nested_fields(field.dataType)


def _field_name_pattern(name: str) -> str:
    """Build a regex matching a field name in which any character may be Unicode-escaped."""
    return "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)


def _may_have_numeric_field(text: Column, names: Sequence[str]) -> Column:
    """Check whether any of the named fields may hold a number, with no false negatives.

    Uses a lookbehind at the few colons followed by a number, which is much cheaper than matching
    every escaped form of every name at every quote. Conservatively returns true if a name may be
    escaped or is separated from its colon by whitespace.
    """
    lookbehinds = "|".join(f'(?<="{re.escape(name)}":)' for name in names)
    code_points = "|".join(
        sorted({f"{ord(char):04x}" for name in names for char in name})
    )
    has_escape = text.contains(r"\u") & text.rlike(rf"\\u(?i:{code_points})")
    return (
        text.rlike(
            rf":(?={_WHITESPACE_PATTERN}[-0-9])(?:{lookbehinds}|(?<=[ \t\r\n]:))"
        )
        | has_escape
    )


def _quote_bare_numbers(text: Column, schema: StructType) -> Column:
    """Quote numbers in string fields so the parser does not normalize them (19.90 to 19.9)."""
    non_string = {
        field.name
        for field in _iter_nested_fields(schema)
        if field.dataType != StringType()
    }
    names = sorted({field.name for field in _iter_nested_fields(schema)} - non_string)
    if not names:
        return text
    key_pattern = f'"(?:{"|".join(map(_field_name_pattern, names))})"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'
    quoted = F.regexp_replace(
        text,
        f"({key_pattern})({_NUMBER_PATTERN})(?={_WHITESPACE_PATTERN}[,}}])",
        '$1"$2"',
    )
    return F.when(_may_have_numeric_field(text, names), quoted).otherwise(text)


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object, regardless of its fields."""
    return F.isnotnull(_extract_single_value(text, "{"))


def json_string_content(text: Column) -> Column:
    """Return the decoded value if `text` is exactly one JSON string, otherwise null."""
    return _extract_single_value(text, '"')


def parse_json_object(
    text: Column, schema: StructType, preserve_numbers: bool = True
) -> Column:
    """Parse text against a schema into a struct of `is_object`, `flawless` and `fields`.

    `is_object` is true if the text is exactly one JSON object; `fields` is only valid in that case.
    A type mismatch nulls only the affected field and sets `flawless` to false. Only invalid input
    is parsed twice, to distinguish type mismatches from malformed JSON. Numbers in string fields
    keep their original formatting; disable `preserve_numbers` to skip scanning for them.
    """
    wrapper = _JsonWrapper()

    def build_result(fields: Column, sentinel: Column) -> Column:
        is_valid = F.isnotnull(fields) & F.isnotnull(sentinel[wrapper.end])
        is_object = is_valid | is_json_object(text)
        return F.struct(
            is_object.alias("is_object"),
            is_valid.alias("flawless"),
            fields.alias("fields"),
        )

    item_schema = StructType([*schema, StructField(wrapper.end, BooleanType())])
    return wrapper.read(
        _quote_bare_numbers(text, schema) if preserve_numbers else text,
        item_schema,
        build_result,
    )


def to_compact_json(value: Column) -> Column:
    """Serialize a struct to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
