"""Topics backed by Kafka, or by Parquet directories when no broker is available.

Both support batch and streaming reads with :data:`~msgflow.sources.schemas.RECORD_SCHEMA`, and
accept *messages*: rows with a ``value`` column and, optionally, ``msg_key``, a ``headers`` struct
and a ``sent`` struct of ``msg_ts`` and ``ts_type``. Messages without ``sent`` are timestamped at
publish time. Kafka messages always are, because the connector does not accept timestamps.
"""

import hashlib
import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Self
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    from_json,
    lit,
    map_entries,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from msgflow.sinks.parquet import parquet_writer
from msgflow.sinks.segments import Segment, SegmentFolder
from msgflow.sinks.tables import SnapshotTable
from msgflow.sources.schemas import POSITION_COLUMNS, RECORD_SCHEMA
from msgflow.sources.tables import check_schema
from msgflow.streaming.runs import StreamRun

# Spark uses 33 bits for per-partition row numbers; folder topics put the segment number above them.
ROW_NUMBER_BITS = 33

# The ts_type of a timestamp assigned by the topic rather than the producer (LogAppendTime).
APPEND_TIME = 1

# Maximum number of pre-existing files pruned by path when a stream starts at "latest".
UNOPENED_FILES = 10_000

ORIGIN_SCHEMA = "partition_id bigint, msg_offset bigint"


def origin_headers(*extra_columns: Column | str) -> Column:
    """Build headers that identify the source record (``ORIGIN_SCHEMA``), plus any extra columns."""
    return struct(*POSITION_COLUMNS, *extra_columns).alias("headers")


class Topic(ABC):
    """Base class for topics that jobs use as sources and sinks."""

    spark: SparkSession

    # Whether streams seek to the run's ``offsets``; if so, the topic must still retain them.
    seeks = True

    def create(self) -> Self:
        """Make the topic readable before the first publish. A no-op for broker-managed topics."""
        return self

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all records from the earliest to the latest offset without committing offsets."""

    @abstractmethod
    def read_stream(self, run: StreamRun) -> DataFrame:
        """Stream records from the run's start position (earliest by default)."""

    @abstractmethod
    def rows_behind(self, batch: DataFrame, covers_backlog: bool = False) -> DataFrame:
        """Return a superset of the topic's unread records up to the end of a micro-batch.

        ``covers_backlog`` means the batch consumed all unread input available when it started.
        """

    @abstractmethod
    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        """Append messages. Returns False if skipped because the label was already committed."""

    @abstractmethod
    def publish_stream(
        self, messages: DataFrame, run: StreamRun, mode: str = "append"
    ) -> StreamingQuery:
        """Start a streaming write. In ``complete`` mode, each trigger appends the full result."""


def _key_bytes(messages: DataFrame) -> Column:
    return (col("msg_key") if "msg_key" in messages.columns else lit(None)).cast(
        "binary"
    )


class FolderTopic(Topic):
    """A Parquet-backed topic. Any Parquet file or directory of records can be read as one.

    Writes are exactly-once per label. Each task writes one topic partition, and offsets increase
    monotonically across writes.
    """

    seeks = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = SegmentFolder(spark, path)
        self.path = str(self.folder.root)
        self.name = self.folder.root.name

    def create(self) -> Self:
        self.folder.root.make_folder()
        return self

    def read(self) -> DataFrame:
        self._check_schema()
        return self.scan()

    def scan(self, headers: str | None = None) -> DataFrame:
        """Read a topic written by this library, including headers if given their DDL schema."""
        schema = StructType(list(RECORD_SCHEMA))
        if headers:
            schema.add("headers", StructType.fromDDL(headers))
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, run: StreamRun) -> DataFrame:
        self._check_schema()
        reader = self.spark.readStream.schema(RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        # Moved files keep their modification time, and by default Spark ignores week-old files.
        reader = reader.option("maxFileAge", "36500d")
        if run.batch_limit:
            reader = reader.option("maxFilesPerTrigger", run.batch_limit)
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent = self.path.rpartition("/")[0]
        pattern = (
            f"{parent}/{{{self.name}}}" if self.folder.root.is_file() else self.path
        )
        return self._without_history(reader.parquet(pattern), run)

    def rows_behind(self, batch: DataFrame, covers_backlog: bool = False) -> DataFrame:
        # Files can arrive out of order, so earlier records may be in files outside this batch.
        return batch if covers_backlog else self.scan()

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        def write_segment(segment: Segment) -> None:
            row_number = monotonically_increasing_id() % (1 << ROW_NUMBER_BITS)
            append_time_columns = current_timestamp().alias("msg_ts"), lit(
                APPEND_TIME
            ).alias("ts_type")
            records = messages.select(
                (row_number + (segment.number << ROW_NUMBER_BITS)).alias("msg_offset"),
                spark_partition_id().cast("long").alias("partition_id"),
                lit(self.name).alias("topic"),
                _key_bytes(messages).alias("msg_key"),
                col("value").cast("binary"),
                *(["sent.*"] if "sent" in messages.columns else append_time_columns),
                *(["headers"] if "headers" in messages.columns else []),
            )
            parquet_writer(records).save(segment.path)

        return self.folder.append(write_segment, label)

    def publish_stream(
        self, messages: DataFrame, run: StreamRun, mode: str = "append"
    ) -> StreamingQuery:
        return run.write_batches(messages, self.create().publish, mode)

    def store(self, records: DataFrame, label: str | None = None) -> bool:
        """Append records as is, preserving their partitions, offsets, timestamps and headers."""
        check_schema(records.schema, RECORD_SCHEMA, f"records for {self.path}")
        return self.folder.append(
            lambda segment: parquet_writer(records).save(segment.path), label
        )

    def _check_schema(self) -> None:
        try:
            actual_schema = self.spark.read.parquet(
                self.path, recursiveFileLookup=True
            ).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        check_schema(actual_schema, RECORD_SCHEMA, self.path)

    def _without_history(self, stream_df: DataFrame, run: StreamRun) -> DataFrame:
        """Exclude exactly the files that existed when the job first started at ``latest``.

        The file list is stored in a table in the checkpoint. The largest files are pruned by a
        metadata filter so Spark never opens them, and the rest are removed with an anti join.
        """
        state_key = "history-" + hashlib.sha256(self.path.encode()).hexdigest()[:16]
        history = SnapshotTable(
            self.spark, run.state_path(state_key), "file string, size bigint"
        )
        # Normalize paths: batch and streaming readers use different numbers of slashes in URIs.
        file_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "").alias(
            "file"
        )

        def snapshot_existing_files() -> int:
            if run.start != "latest":
                return 0
            files_df = self.scan().select(
                file_path, col("_metadata.file_size").alias("size")
            )
            history.replace(files_df.distinct(), "first-start")
            return history.read().count()

        file_count = run.remember(self.spark, state_key, snapshot_existing_files)
        if not file_count:
            return stream_df
        largest_files = (
            history.read().orderBy(desc("size")).limit(UNOPENED_FILES).collect()
        )
        pruned_df = stream_df.where(
            ~file_path.isin([row.file for row in largest_files])
        )
        if file_count == len(largest_files):
            return pruned_df
        return (
            pruned_df.select("*", file_path)
            .join(history.read(), "file", "left_anti")
            .drop("file")
        )


class KafkaTopic(Topic):
    """A Kafka-backed topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Reads never commit consumer group offsets. Writes are at-least-once because Kafka does not
    track labels. ``options`` are passed through to the connector, for example
    ``kafka.security.protocol`` or ``minPartitions``, which splits a large partition across tasks.
    """

    FORMAT = "kafka"
    _EARLIEST = -2

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.FORMAT).options(
            **self._options,
            subscribe=self.name,
            startingOffsets="earliest",
            endingOffsets="latest",
        )
        return self._as_records(reader.load())

    def read_stream(self, run: StreamRun) -> DataFrame:
        starting_offsets = run.start or "earliest"
        if run.offsets:
            # The connector needs an offset for every partition, and fails if the last are missing.
            offsets = {
                n: run.offsets.get(n, self._EARLIEST)
                for n in range(max(run.offsets) + 1)
            }
            starting_offsets = json.dumps({self.name: offsets})
        reader = self.spark.readStream.format(self.FORMAT).options(
            **self._options, subscribe=self.name, startingOffsets=starting_offsets
        )
        if run.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", run.batch_limit)
        return self._as_records(reader.load())

    def rows_behind(self, batch: DataFrame, covers_backlog: bool = False) -> DataFrame:
        return batch

    def publish(self, messages: DataFrame, label: str | None = None) -> bool:
        writer = self._as_kafka_rows(messages).write.format(self.FORMAT).mode("append")
        writer.options(**self._options, topic=self.name).save()
        return True

    def publish_stream(
        self, messages: DataFrame, run: StreamRun, mode: str = "append"
    ) -> StreamingQuery:
        writer = (
            self._as_kafka_rows(messages)
            .writeStream.format(self.FORMAT)
            .outputMode(mode)
        )
        return run.launch(writer.options(**self._options, topic=self.name))

    @staticmethod
    def _as_records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            col("offset").alias("msg_offset"),
            col("partition").cast("long").alias("partition_id"),
            "topic",
            col("key").alias("msg_key"),
            "value",
            col("timestamp").alias("msg_ts"),
            col("timestampType").alias("ts_type"),
        )

    @staticmethod
    def _as_kafka_rows(messages: DataFrame) -> DataFrame:
        columns = [_key_bytes(messages).alias("key"), col("value").cast("binary")]
        if "headers" in messages.columns:
            header_map = from_json(to_json("headers"), "map<string, string>")
            columns.append(
                map_entries(header_map.cast("map<string, binary>")).alias("headers")
            )
        return messages.select(*columns)


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic from ``kafka://host:port[,host:port]/name[?option=value]`` or a Parquet path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(spark, address)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, not {address!r}")
    return KafkaTopic(spark, url.netloc, name, dict(parse_qsl(url.query)))
