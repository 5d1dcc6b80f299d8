"""Offset commit log that exposes a streaming job's progress to consumer group reports."""

import hashlib
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from msgflow.operators.consumers import get_latest_commits
from msgflow.operators.offsets import (
    OFFSET_RANGE_SCHEMA,
    OffsetRange,
    collect_partition_rows,
)
from msgflow.sinks.tables import SnapshotTable
from msgflow.sources.paths import SharedPath
from msgflow.sources.schemas import COMMIT_SCHEMA
from msgflow.sources.tables import from_rows


class CommitLog:
    """One consumer group's offset commits, appended to a Parquet table with ``COMMIT_SCHEMA``.

    Spark tracks stream progress in its checkpoint and does not commit offsets to the broker. These
    commits let a job appear in lag reports, protect unread records from retention, and resume
    after losing its checkpoint.

    Offset ranges are written to a write-ahead log before processing and committed afterwards.
    After a crash in between, the next run recovers the same ranges with the same label.
    """

    def __init__(self, spark: SparkSession, path: str, group: str):
        self.spark = spark
        self.path = path
        self.group = group
        self._notes = (
            f"{path}/_groups/{hashlib.sha256(group.encode()).hexdigest()[:16]}"
        )
        self._announced = SnapshotTable(spark, self._notes, OFFSET_RANGE_SCHEMA)
        SharedPath(spark, path).make_folder()

    def read(self) -> DataFrame:
        """Return all commits for this consumer group."""
        commits_df = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
        return commits_df.where(col("group_id") == self.group)

    def positions(self) -> dict[int, int]:
        """Return the next offset to read for each partition that has a commit."""
        return dict(
            collect_partition_rows(get_latest_commits(self.read()).drop("group_id"))
        )

    def announce(self, ranges: Sequence[OffsetRange]) -> None:
        self._announced.replace(self._table(ranges))

    def label(self) -> str:
        """Return the unique label of the latest offset ranges in the write-ahead log."""
        return f"{self._log_id}-{self._announced.versions()}"

    def unfinished(self) -> list[OffsetRange]:
        """Return the offset ranges in the write-ahead log that have not been committed."""
        committed_df = self.read().select(
            "partition_id", col("committed_offset").alias("end_offset")
        )
        pending_df = self._announced.read().join(
            committed_df, committed_df.columns, "left_anti"
        )
        return [
            OffsetRange(*row)
            for row in collect_partition_rows(pending_df.select(*OffsetRange._fields))
        ]

    def commit(self, ranges: Sequence[OffsetRange]) -> None:
        """Atomically commit the ranges' end offsets as the next offsets to read."""
        self._table(ranges).select(
            lit(self.group).alias("group_id"),
            "partition_id",
            col("end_offset").alias("committed_offset"),
            current_timestamp().alias("commit_ts"),
            lit(self.spark.sparkContext.applicationId).alias("member_id"),
        ).write.mode("append").parquet(self.path)

    def _table(self, ranges: Sequence[OffsetRange]) -> DataFrame:
        return from_rows(self.spark, ranges, self._announced.schema).coalesce(1)

    @cached_property
    def _log_id(self) -> str:
        id_file = SharedPath(self.spark, f"{self._notes}/_id.json")
        if not id_file.exists():
            id_file.write_json(uuid.uuid4().hex[:16])
        return id_file.read_json()
