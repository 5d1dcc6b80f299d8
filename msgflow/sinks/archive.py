"""Long-term topic archive: plain Parquet partitioned by day, with compaction.

Files are stored in ``<archive>/msg_day=.../part=N`` and work with any Parquet reader. Streaming
batches use even part numbers. Compacting a day writes one part with the next odd number, which
supersedes all lower parts; these are moved to ``<archive>/_superseded`` and never deleted.

Appends and compactions both stage all their day partitions in a hidden journal before publishing
them, and move new parts in before moving old ones out. Each first completes any moves left by an
interrupted run. :meth:`Archive.read` stays consistent during publishing, when other readers could
see a partial batch or duplicate records. Compaction can run concurrently with the stream, but
queries that are still reading the superseded files will fail.
"""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod
from pyspark.sql.types import DateType, IntegerType, StructType
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions.clock import message_day
from msgflow.operators.joins import join_lookup
from msgflow.operators.records import count_records
from msgflow.sinks.parquet import parquet_writer
from msgflow.sinks.segments import Segment, SegmentFolder
from msgflow.sources.paths import SharedPath
from msgflow.sources.schemas import POSITION_COLUMNS, RECORD_SCHEMA, build_schema
from msgflow.sources.tables import from_rows
from msgflow.streaming.runs import StreamRun

TARGET_FILE_BYTES = 128 << 20

_COMPACTION_MARKER = "_compaction.json"
_ARCHIVE_SCHEMA = (
    StructType([*RECORD_SCHEMA]).add("msg_day", "date").add("part", "long")
)
_FILE_PLAN_SCHEMA = build_schema(
    msg_day=DateType(), first_file=IntegerType(), files=IntegerType()
)


class CompactionMismatchError(RuntimeError):
    """Raised when compacted record counts do not match the source. No files are replaced."""


def _parse_partition_value(dir_name: str) -> str:
    return dir_name.partition("=")[2]


class Archive:
    """A Parquet archive of raw records, stored byte for byte, plus a ``msg_day`` column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = SharedPath(spark, path)
        self._batches = SegmentFolder(spark, f"{self._root}/_batches")
        self._compactions = SegmentFolder(spark, f"{self._root}/_compactions")

    def append_stream(self, records: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start archiving a stream. Late records go to their event-date partition, however old."""
        self._root.make_folder()
        return run.each_batch(records, self.append)

    def append(self, records: DataFrame, label: str | None = None) -> None:
        """Append one batch, skipping it if its label has already been archived."""
        rebalanced_df = records.select(*RECORD_SCHEMA.names, message_day()).hint(
            "rebalance", "msg_day"
        )
        writer = parquet_writer(rebalanced_df).partitionBy("msg_day")
        self._place_batch()
        self._batches.append(lambda segment: writer.save(segment.path), label)
        self._place_batch()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Filters on ``msg_day`` prune partitions."""
        paths = [str(self._root)] if days is None else self._day_folders(days)
        return self._scan(paths, self._next_part())

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        days: Collection[date] | None = None,
    ) -> list[date]:
        """Deduplicate day partitions and rewrite them into files of about ``target_bytes``.

        Returns the compacted days. Days with no new data since their last compaction are skipped.
        """
        self._place_compaction()
        part = self._next_part()
        dirs_to_compact = [
            day_dir
            for day_dir in self._day_folders(days)
            if any(
                old_part < part and old_part % 2 == 0
                for old_part in self._parts(day_dir)
            )
        ]
        dir_names = [day_dir.rpartition("/")[2] for day_dir in dirs_to_compact]

        def write_segment(segment: Segment) -> None:
            self._rewrite(self._scan(dirs_to_compact, part), target_bytes, segment.path)
            SharedPath(self.spark, f"{segment.path}/{_COMPACTION_MARKER}").write_json(
                [part, dir_names]
            )

        if dirs_to_compact:
            self._compactions.append(write_segment)
            self._place_compaction()
        return [date.fromisoformat(_parse_partition_value(name)) for name in dir_names]

    def _day_folders(self, days: Collection[date] | None) -> list[str]:
        return [
            f"{self._root}/{name}"
            for name in self._root.children()
            if days is None or date.fromisoformat(_parse_partition_value(name)) in days
        ]

    def _parts(self, day_dir: str) -> list[int]:
        return [
            int(_parse_partition_value(name))
            for name in SharedPath(self.spark, day_dir).children()
        ]

    def _next_part(self) -> int:
        """Return the next odd part number above all fully published batches."""
        if batch := self._batches.newest():
            return 2 * batch.number + (
                -1 if SharedPath(self.spark, batch.path).children() else 1
            )
        return -1

    def _scan(self, paths: list[str], max_part: int) -> DataFrame:
        reader = self.spark.read.schema(_ARCHIVE_SCHEMA).option(
            "basePath", str(self._root)
        )
        df = reader.parquet(*paths).where(col("part") <= max_part)
        if compaction := self._compactions.newest():
            journal = SharedPath(self.spark, compaction.path)
            part, days = (journal / _COMPACTION_MARKER).read_json()
            published_days = [
                date.fromisoformat(_parse_partition_value(day))
                for day in {*days} - {*journal.children()}
            ]
            df = df.where(~(col("msg_day").isin(published_days) & (col("part") < part)))
        return df.drop("part")

    def _place_batch(self) -> None:
        if batch := self._batches.newest():
            journal = SharedPath(self.spark, batch.path)
            for day in journal.children():
                (journal / day).publish_as(
                    self._root / f"{day}/part={2 * batch.number}"
                )

    def _place_compaction(self) -> None:
        if compaction := self._compactions.newest():
            journal = SharedPath(self.spark, compaction.path)
            part, days = (journal / _COMPACTION_MARKER).read_json()
            for day in days:
                if (journal / day).exists():
                    (journal / day).publish_as(self._root / f"{day}/part={part}")
                for old_part in self._parts(f"{self._root}/{day}"):
                    if old_part < part:
                        part_path = f"{day}/part={old_part}"
                        (self._root / part_path).publish_as(
                            self._root / f"_superseded/{part_path}"
                        )

    def _rewrite(self, df: DataFrame, target_bytes: int, path: str) -> None:
        file_sizes_df = df.select(
            "msg_day", "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        file_plan, file_count = [], 0
        for day, day_bytes in (
            file_sizes_df.groupBy("msg_day").sum("file_size").collect()
        ):
            file_plan.append((day, file_count, math.ceil(day_bytes / target_bytes)))
            file_count += file_plan[-1][2]

        # Use one task per output file so that a skewed day is still written in parallel.
        file_index = col("first_file") + pmod(F.hash(*POSITION_COLUMNS), col("files"))
        compacted_df = (
            join_lookup(
                df.distinct(),
                from_rows(self.spark, file_plan, _FILE_PLAN_SCHEMA),
                ["msg_day"],
            )
            .repartitionById(max(file_count, 1), file_index)
            .select(*RECORD_SCHEMA.names, "msg_day")
            .sortWithinPartitions("msg_day", *POSITION_COLUMNS)
        )
        parquet_writer(compacted_df).partitionBy("msg_day").save(path)

        expected_counts_df = count_records(df, ["msg_day"])
        actual_counts_df = (
            self.spark.read.schema(RECORD_SCHEMA)
            .parquet(path)
            .groupBy(message_day())
            .count()
        )
        if dict(expected_counts_df.collect()) != dict(actual_counts_df.collect()):
            raise CompactionMismatchError(f"record counts per day differ in {path}")
