"""Replay stored records into a streaming job in caller-defined batches."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from msgflow.sinks.parquet import parquet_writer
from msgflow.sources.paths import SharedPath
from msgflow.sources.schemas import RECORD_SCHEMA
from msgflow.sources.topics import FolderTopic

# Cap file size: readers cannot split a row group, and one file per task would hold millions of rows.
ROWS_PER_FILE = 100_000


class Feed:
    """Numbered batches of records, staged in a directory until they are released to ``topic``.

    Loading is a single parallel write. Releasing is a rename, so each batch arrives atomically.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = SharedPath(spark, base_dir)
        self._waiting = self._folder / "waiting"
        self.topic = FolderTopic(spark, f"{base_dir}/topic").create()

    def load(self, records: DataFrame, batch_no: Column) -> "Feed":
        """Stage the records, partitioned by the ``batch_no`` expression."""
        temp_dir = self._folder / f"loading-{uuid.uuid4().hex}"
        numbered_df = records.select(
            *RECORD_SCHEMA.names, batch_no.cast("long").alias("delivery")
        )
        writer = parquet_writer(numbered_df).option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.partitionBy("delivery").save(str(temp_dir))
        temp_dir.publish_as(self._waiting)
        return self

    def waiting(self) -> list[int]:
        """Return the sorted numbers of the non-empty batches that have not been released yet."""
        return sorted(int(name.partition("=")[2]) for name in self._waiting.children())

    def release(self, batch_no: int) -> None:
        """Move a staged batch into the topic, if it has any records."""
        batch_dir = self._waiting / f"delivery={batch_no}"
        if batch_dir.exists():
            batch_dir.publish_as(self.topic.folder.root / f"{batch_no:010d}-delivery")

    def play_to(self, query: StreamingQuery) -> None:
        """Release batches in order, one per micro-batch of a query on ``topic``, then stop it."""
        try:
            query.processAllAvailable()
            for batch_no in self.waiting():
                self.release(batch_no)
                query.processAllAvailable()
        finally:
            query.stop()
