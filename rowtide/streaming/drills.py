"""Fault injection helpers that jobs use to verify stream recovery."""

from __future__ import annotations

from typing import NoReturn

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from rowtide.streaming.consumer import Consumer

_INJECTED_FAILURE_MESSAGE = (
    "recovery drill: stopping a batch before its position is stored"
)


def crash(*_arguments: object) -> NoReturn:
    """Fail the running batch."""
    raise RuntimeError(_INJECTED_FAILURE_MESSAGE)


def run_until_injected_failure(consumer: Consumer, writer: DataStreamWriter) -> None:
    """Run a stream whose first batch calls `crash`. Raise on any other batch outcome."""
    query = consumer.start(writer, interval=None)
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE in str(exc):
            return
        raise
    if any(progress.numInputRows for progress in query.recentProgress):
        raise RuntimeError("the stream was expected to crash, but it finished")
