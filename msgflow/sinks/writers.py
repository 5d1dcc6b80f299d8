"""Custom sinks that open one client per partition of a batch."""

import re
import sys
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from msgflow.sinks.segments import Segment
from msgflow.sources.schemas import RECORD_SCHEMA
from msgflow.sources.topics import APPEND_TIME, ROW_NUMBER_BITS, FolderTopic

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_RECORD_SCHEMA = to_arrow_schema(RECORD_SCHEMA)


class Output(Protocol):
    """A sink for message batches, such as a topic or one of the outputs in this module."""

    def publish(self, messages: DataFrame, label: str | None = None) -> bool: ...


class PartitionWriter(Protocol):
    """An executor-side client that writes one partition of one batch."""

    def send(self, payloads: pa.Array) -> None:
        """Write the next payloads, given as an Arrow binary array."""

    def flush(self) -> None:
        """Durably commit all sent payloads. Called once, only if the whole partition was sent."""

    def close(self) -> None:
        """Release the client. Always called, even after a failure."""


def write_partitions(
    messages: DataFrame, open_writer: Callable[[int], PartitionWriter]
) -> None:
    """Send each partition's payloads through a writer from ``open_writer(partition_id)``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = open_writer(TaskContext.get().partitionId())
        try:
            for batch in batches:
                writer.send(batch.column("value"))
            writer.flush()
        finally:
            writer.close()
        return iter(())

    payloads = messages.select(col("value").cast("binary"))
    payloads.mapInArrow(write_partition, payloads.schema).write.format("noop").mode(
        "append"
    ).save()


class ClientOutput:
    """A sink that sends each batch through writers from ``open_writer(label, partition_id)``.

    Task retries and batch replays reopen a writer with the same label. Delivery is
    at-least-once unless the target system deduplicates these writes.
    """

    def __init__(self, open_writer: Callable[[str | None, int], PartitionWriter]):
        self._open_writer = open_writer

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        write_partitions(messages, partial(self._open_writer, label))
        return True


class RecordFileWriter:
    """A :class:`PartitionWriter` that writes topic records to a single Parquet file."""

    def __init__(
        self, output_dir: str, topic: str, first_offset: int, partition_id: int
    ):
        uri = re.sub("^s3a:", "s3:", output_dir).removeprefix("file:")
        self._files, output_dir = FileSystem.from_uri(uri)
        self._files.create_dir(output_dir)
        # Attempts use hidden temp files and share one final name, so retries add no duplicates.
        self._draft = f"{output_dir}/_{uuid.uuid4().hex}"
        self._final = f"{output_dir}/part-{partition_id:05d}.parquet"
        self._file = pq.ParquetWriter(
            self._draft, _ARROW_RECORD_SCHEMA, filesystem=self._files
        )
        self._offset = first_offset
        self._constants = {
            "partition_id": partition_id,
            "topic": topic,
            "msg_key": None,
            "msg_ts": datetime.now(UTC),
            "ts_type": APPEND_TIME,
        }

    def send(self, payloads: pa.Array) -> None:
        count = len(payloads)
        columns = {
            name: pa.repeat(value, count) for name, value in self._constants.items()
        }
        columns.update(
            msg_offset=np.arange(self._offset, self._offset + count), value=payloads
        )
        self._file.write_table(pa.table(columns, schema=_ARROW_RECORD_SCHEMA))
        self._offset += count

    def flush(self) -> None:
        self._file.close()
        self._files.move(self._draft, self._final)

    def close(self) -> None:
        self._file.close()


class FolderClientOutput:
    """A sink that writes to a folder topic through partition writers, exactly once per label."""

    def __init__(
        self,
        topic: FolderTopic,
        writer: Callable[..., PartitionWriter] = RecordFileWriter,
    ):
        self._topic = topic
        self._writer = writer

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        def write_segment(segment: Segment) -> None:
            first_offset = segment.number << ROW_NUMBER_BITS
            open_writer = partial(
                self._writer, segment.path, self._topic.name, first_offset
            )
            write_partitions(messages, open_writer)

        return self._topic.folder.append(write_segment, label)
