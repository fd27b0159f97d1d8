"""Run this package's Python code on executors in size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.session import work_folder
from rowtide.sinks.files import Folder

# Each batch is copied several times between the JVM and Python, and every copy is off-heap.
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_supplied_contexts: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to all current and future executors, and limit the Arrow batch size.

    If the package was imported from an archive, it is assumed to be distributed already. A batch
    size configured by the cluster or the caller is not overridden.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    context = spark.sparkContext
    if context in _supplied_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, work_folder(spark, "code"))
    name = f"rowtide-{uuid.uuid4().hex}.zip"
    folder.publish_bytes(name, zip_buffer.getvalue())
    context.addPyFile(quote(f"{folder.uri}/{name}", safe=":/@"))
    _supplied_contexts.add(context)


@contextmanager
def task_memory() -> Iterator[None]:
    """Make Arrow share NumPy's system allocator, and release unused memory before and after a task.

    Python workers are reused and would otherwise retain the peak memory of every operator they ran.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    pool.release_unused()
    yield
    pool.release_unused()


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition through `func` as Arrow batches."""

    def run_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_memory():
            yield from func(batches)

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(run_task, schema)


def iter_slices[T: (pa.Array, pa.RecordBatch)](
    data: T, max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Yield consecutive non-empty slices, each either a single row or at most `max_bytes` in size."""
    if len(data) > 1 and data.nbytes > max_bytes:
        yield from iter_slices(data[: len(data) // 2], max_bytes)
        yield from iter_slices(data[len(data) // 2 :], max_bytes)
    elif len(data):
        yield data


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of each batch. It must return the columns of `schema` in order."""
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch, max_bytes):
                yield pa.record_batch(list(func(chunk)), schema=arrow_schema)

    return map_batches(rows, process_partition, schema)


def map_rows(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType | str,
    batch_rows: int = 128,
) -> DataFrame:
    """Stream each partition through `func` as dictionaries, for operations that span multiple rows."""
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch)
            for row in chunk.to_pylist()
        )
        buffer, n_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            n_bytes += sum(
                len(value) for value in row.values() if isinstance(value, Sized)
            )
            if len(buffer) == batch_rows or n_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(rows, process_partition, schema)


def _resolve_arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
