"""Run multiple consumers of the same log concurrently."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Self

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.streaming.consumer import IMMEDIATE_TRIGGER_INTERVAL, Consumer

_POLL_INTERVAL_SECONDS = 1


class FanOut:
    """Context manager that runs a set of named streaming queries.

    Each query has its own checkpoint at `checkpoint_root/<name>`, so it can lag or be restarted
    without affecting the others.
    """

    def __init__(
        self,
        writers: Mapping[str, DataStreamWriter],
        checkpoint_root: str,
        interval: str | None = IMMEDIATE_TRIGGER_INTERVAL,
    ) -> None:
        self._writers = writers
        self._checkpoints = checkpoint_root
        self._interval = interval
        self.running: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Self:
        try:
            for name in self._writers:
                self.start(name)
        except Exception:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for name in list(self.running):
            self.stop(name)

    def start(self, name: str) -> None:
        """Start a consumer from its checkpoint."""
        consumer = Consumer(f"{self._checkpoints}/{name}")
        self.running[name] = consumer.start(self._writers[name], self._interval)

    def stop(self, name: str) -> None:
        """Stop one consumer and leave the others running."""
        self.running.pop(name).stop()

    def catch_up(self) -> None:
        """Block until the running consumers have processed all available data."""
        for query in self.running.values():
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all consumers terminate. Raise as soon as one fails."""
        active = list(self.running.values())
        while active:
            active = [
                query
                for query in active
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
