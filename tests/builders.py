"""Helpers for building small test inputs. All values are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.functions.times import parse_utc
from rowtide.shop import ORDERS
from rowtide.sources.tables import SCHEMAS

START_TIME = parse_utc("2024-01-01")


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first, timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_envelope(
    op: str = "c", key: int | None = 1, lsn: int | None = 10, **fields: object
) -> bytes:
    """Build a serialized CDC envelope whose row image has the given fields."""
    image = {"id": key, **fields}
    payload = {
        "before": image if op == "d" else None,
        "after": None if op == "d" else image,
        "source": {
            "schema": "public",
            "table": "orders",
            "lsn": lsn,
            "ts_ms": 1_704_067_200_000,
        },
        "op": op,
    }
    return json.dumps({"payload": payload}).encode()


def make_log_df(
    spark: SparkSession, values: Iterable[bytes | None], first_offset: int = 0
) -> DataFrame:
    """Create a change log DataFrame with consecutive offsets on the orders topic."""
    rows = [
        (ORDERS.topic, 0, offset, START_TIME, None, value)
        for offset, value in enumerate(values, first_offset)
    ]
    return frame(spark, SCHEMAS["change_log"], rows)


def change(
    order_id: int, lsn: int, op: str, minute: float = 0, **fields: object
) -> dict:
    """Build a typed change event committed `minute` minutes after `START_TIME`."""
    defaults = {
        "customer_name": "Ada",
        "price": Decimal(2),
        "quantity": 1,
        "status": "PENDING",
    }
    return {
        "order_id": order_id,
        "lsn": lsn,
        "op": op,
        "commit_time": START_TIME + timedelta(minutes=minute),
        "prior_id": fields.pop("prior_id", None),
        "after_row": None if op == "d" else {**defaults, **fields},
    }


def make_changes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of typed order change events."""
    return frame(spark, SCHEMAS["order_changes"], rows)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]
