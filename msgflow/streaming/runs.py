"""Run configuration for streaming jobs: checkpoint, trigger, starting offsets and batch size."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from msgflow.sources.paths import SharedPath

START_POSITIONS = ("earliest", "latest")


@dataclass(frozen=True)
class StreamRun:
    """Settings shared by all streaming jobs.

    checkpoint: directory for the job's progress and state; a restarted job resumes from it.
    drain: process the currently available input and stop, instead of running continuously.
    interval: trigger interval, such as ``"10 seconds"``; if unset, batches run back to back.
    start: starting position of the first run, ``earliest`` or ``latest``; the default is per job.
    batch_limit: maximum number of records (Kafka) or files (folder topics) per batch.
    offsets: per-partition offsets that the first run may skip ahead to. Kafka seeks to them.
    """

    checkpoint: str
    drain: bool = False
    interval: str | None = None
    start: str | None = None
    batch_limit: int | None = None
    offsets: Mapping[int, int] | None = None

    def __post_init__(self) -> None:
        if self.start not in (None, *START_POSITIONS):
            raise ValueError(f"start must be earliest or latest, not {self.start!r}")
        if self.batch_limit is not None and self.batch_limit < 1:
            raise ValueError("batch_limit must be at least 1")

    def with_defaults(self, **defaults: Any) -> "StreamRun":
        """Return a copy with ``defaults`` applied to any unset settings."""
        updates = {
            name: value
            for name, value in defaults.items()
            if getattr(self, name) is None
        }
        return replace(self, **updates)

    def state_path(self, name: str) -> str:
        """Return a path in the checkpoint for job-managed state, separate from Spark's own."""
        return f"{self.checkpoint}/job/{name}"

    def remember(
        self, spark: SparkSession, name: str, default_factory: Callable[[], Any]
    ) -> Any:
        """Return a small value from the checkpoint, computing and storing it on the first run."""
        state_file = SharedPath(spark, self.state_path(f"{name}.json"))
        if state_file.exists():
            return state_file.read_json()
        value = default_factory()
        state_file.write_json(value)
        return value

    def job_id(self, spark: SparkSession) -> str:
        """Return the stable id that prefixes this checkpoint's batch labels."""
        return self.remember(spark, "id", lambda: uuid.uuid4().hex[:16])

    def is_first_start(self, spark: SparkSession) -> bool:
        """Return True if no batch has been started from this checkpoint yet."""
        return not SharedPath(spark, f"{self.checkpoint}/offsets").children()

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a configured writer with this run's checkpoint and trigger."""
        if self.drain:
            writer = writer.trigger(availableNow=True)
        elif self.interval:
            writer = writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", self.checkpoint).start()

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, label)`` per micro-batch, committing progress after it returns.

        The label is an idempotency key: it is stable across replays and unique to this checkpoint,
        so outputs can skip batches that they have already written.
        """
        job_id = self.job_id(stream_df.sparkSession)

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            with _shorten_error_on_stop():
                handler(batch_df, f"{job_id}-{batch_no}")

        return self.launch(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def write_batches(
        self,
        stream_df: DataFrame,
        write: Callable[[DataFrame, str], bool],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run :meth:`each_batch` for one output whose ``write`` returns False on a skipped batch."""

        def process_batch(batch_df: DataFrame, label: str) -> None:
            if not write(batch_df, label):
                # Force evaluation: Spark only commits streaming state when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        return self.each_batch(stream_df, process_batch, mode)


@contextmanager
def _shorten_error_on_stop() -> Iterator[None]:
    """Truncate the error that a batch raises when its query is stopped.

    Spark distinguishes a stop from a failure by matching a regex against the error message, which
    overflows the stack on a full Java stack trace. Only the text needed for the match is kept.
    """
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception.toString().partition("\n")[0]
        if "Interrupt" not in cause and "SPARK_JOB_CANCELLED" not in cause:
            raise
        raise InterruptedError(
            f"py4j.protocol.Py4JJavaError: {error.errmsg}{cause}"
        ) from None


def parse_batch_number(label: str) -> int:
    """Extract the micro-batch number from a batch label."""
    return int(label.rpartition("-")[2])


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block so that multiple outputs read the source only once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the stream by ``keys``, with ``is_new`` true in the batch where a key first appears.

    Intended for ``update`` output mode, where each batch looks up only its own keys in the state
    store. Unlike ``dropDuplicates``, it reduces a hot key to one row per task before the shuffle.
    Batches are identified by their start timestamp, which the checkpoint preserves for replays.
    """
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped_df.groupBy(*keys).agg(is_new, *aggregates)
