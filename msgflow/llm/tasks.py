"""Helpers for processing size-limited Arrow batches in Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import wraps
from inspect import isgeneratorfunction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from msgflow.llm.arrays import chunk_row_ranges, run_offsets, unpack_strings
from msgflow.session import settings
from msgflow.sources.paths import distribute_package

BATCH_BYTES = 1 << 21

Batches = Iterator[pa.RecordBatch]


def text_bytes(text: Column | str = "text") -> Column:
    """Convert text to UTF-8 bytes, treating null as empty and replacing invalid bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).cast("binary")


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Compute one value per text by applying ``func`` to batches of whole :func:`text_bytes` values."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_row_ranges(unpack_strings(texts)[1], batch_bytes):
                yield func(texts[start:end])

    return arrow_function(process_batches, return_type)(text_bytes(text))


def _with_memory_release(
    func: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``func`` to release freed memory to the operating system when it finishes.

    Python workers are reused across stages. Without this, the Arrow allocator and the libc
    allocator used by NumPy would each retain their peak allocation.
    """

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def arrow_function(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that is evaluated once per row.

    The UDF is marked nondeterministic so that Spark does not duplicate it into filters.
    """
    distribute_package(SparkSession.active())
    udf_func = _with_memory_release(func) if isgeneratorfunction(func) else func
    return arrow_udf(udf_func, return_type).asNondeterministic()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(_with_memory_release(func), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Distribute this package and call ``applyInArrow``. The caller must limit each group's size."""
    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(func, schema)


def rebatch_by_bytes(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches to limit their ``text`` column to approximately ``batch_bytes``."""
    for batch in batches:
        for start, end in chunk_row_ranges(
            unpack_strings(batch["text"])[1], batch_bytes
        ):
            yield batch[start:end]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow input batches to about ``BATCH_BYTES``.

    The default limit is 64 MB, and both the Python worker and the executor hold copies of a batch.
    """
    # Spark closes a batch only after a row exceeds the limit, so leave headroom for that row.
    limit = BATCH_BYTES - BATCH_BYTES // 32
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(limit)})


def batch_by_weight[T](
    items: Iterable[T], weight_func: Callable[[T], float], limit: float
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total weight of ``limit``; oversized items get their own batch."""
    batch, batch_weight = [], 0
    for item in items:
        weight = weight_func(item)
        if batch and batch_weight + weight > limit:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += weight
    if batch:
        yield batch


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch rows so that no group spans batches. Input must be grouped by the integer ``key``."""
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        if rows.num_rows:
            last_group_start = run_offsets(rows[key].to_numpy())[-2]
            if last_group_start:
                yield rows[:last_group_start]
            pending_rows = rows[last_group_start:]
    if pending_rows is not None:
        yield pending_rows
