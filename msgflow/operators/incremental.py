"""Incremental batch jobs that resume from stored offsets instead of rereading a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from msgflow.functions.clock import message_day
from msgflow.operators import ordered
from msgflow.operators.consumers import get_latest_commits
from msgflow.operators.enrichment import enrich_history
from msgflow.operators.offsets import filter_from_offsets, get_partition_bounds
from msgflow.operators.parsing import with_parity_flag
from msgflow.operators.records import count_records
from msgflow.sinks.tables import SnapshotTable
from msgflow.sources.paths import checkpointed
from msgflow.sources.topics import Topic, origin_headers

# Maps each counter column to the parity flag value it counts.
_COUNTERS = {"even_counter": True, "odd_counter": False, "unflagged": None}


class BacklogEnricher:
    """Batch enrichment job that resumes from committed offsets.

    The first run starts from a consumer group's commits; later runs use the job's own commit
    table under ``path``. Each run persists its planned offset ranges, publishes the records,
    then commits. After a crash, the next run reuses the same ranges and label, which gives
    exactly-once delivery to a folder topic.
    """

    def __init__(self, spark: SparkSession, path: str, group: str = "enricher"):
        self._group = group
        self._ranges = SnapshotTable(
            spark,
            f"{path}/ranges",
            "partition_id bigint, start_offset bigint, end_offset bigint",
        )
        self.commits = SnapshotTable(
            spark, f"{path}/commits", "partition_id bigint, committed_offset bigint"
        )

    def run(self, records: DataFrame, group_commits: DataFrame, output: Topic) -> bool:
        """Publish the enriched backlog with origin headers. Return True if there was a backlog."""
        label = f"backlog-{self.commits.versions()}"
        self._ranges.replace(self._plan(records, group_commits), label)
        ranges = self._ranges.read()
        pending = ranges.where(col("start_offset") < col("end_offset"))
        has_backlog = not pending.isEmpty()
        if has_backlog:
            backlog = filter_from_offsets(records, pending).where(
                col("msg_offset") < col("end_offset")
            )
            output.publish(
                enrich_history(backlog).select(origin_headers(), "value"), label
            )
        self.commits.replace(
            ranges.withColumnRenamed("end_offset", "committed_offset"), label
        )
        return has_backlog

    def _plan(self, records: DataFrame, group_commits: DataFrame) -> DataFrame:
        group_offsets = get_latest_commits(
            group_commits.where(col("group_id") == self._group)
        )
        job_offsets = self.commits.read().withColumnRenamed(
            "committed_offset", "own_offset"
        )
        partitions = get_partition_bounds(records).join(
            job_offsets, "partition_id", "full"
        )
        resume_offset = coalesce("own_offset", "committed_offset")
        end = coalesce("end_offset", "own_offset")
        # An offset past the end means the partition was recreated, so reset to the earliest offset.
        start = when(resume_offset <= end, resume_offset).otherwise(col("begin_offset"))
        return partitions.join(group_offsets, "partition_id", "left").select(
            "partition_id", start.alias("start_offset"), end.alias("end_offset")
        )


class DailyCounts:
    """Daily even and odd counts, updated incrementally from new offsets.

    The table has one row per day and partition, including the highest offset counted. Counts and
    progress are therefore committed atomically and always stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(
            spark,
            path,
            "msg_day date, partition_id bigint, even_counter bigint, odd_counter bigint, "
            "unflagged bigint, last_offset bigint, first_load int, last_load int, loads int",
        )

    def load(self, records: DataFrame) -> bool:
        """Add records past the stored offsets to their event day's counts, however late they are.

        Return True if there were new records; otherwise the table is left unchanged.
        """
        existing = self._table.read()
        load_number = lit(self._table.versions() + 1)
        last_offsets = existing.groupBy("partition_id").agg(
            F.max("last_offset").alias("reached")
        )
        start = coalesce(col("reached") + 1, "begin_offset").alias("start_offset")
        bounds = get_partition_bounds(records).join(
            last_offsets, "partition_id", "left"
        )
        pending = checkpointed(
            bounds.where(start < col("end_offset")).select("partition_id", start)
        )
        if pending.isEmpty():
            return False
        counts = count_records(
            with_parity_flag(filter_from_offsets(records, pending)).select(
                "*", message_day()
            ),
            ["msg_day", "partition_id", "flag"],
            last_offset=ordered.max_aggregate("msg_offset"),
        )
        counters = {
            name: when(col("flag").eqNullSafe(flag), col("records")).otherwise(0)
            for name, flag in _COUNTERS.items()
        }
        updates = counts.withColumns(
            {**counters, "first_load": load_number, "last_load": load_number}
        )
        combined = existing.unionByName(updates, allowMissingColumns=True)
        merged = combined.groupBy("msg_day", "partition_id").agg(
            *(F.sum(name).alias(name) for name in _COUNTERS),
            F.max("last_offset").alias("last_offset"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        return self._table.replace(merged.withColumn("loads", load_number))

    def read(self) -> DataFrame:
        """Return each day's totals and whether the last load inserted, updated or kept them."""
        action = (
            when(F.min("first_load") == F.max("loads"), "inserted")
            .when(F.max("last_load") == F.max("loads"), "updated")
            .otherwise("kept")
        )
        totals = (F.sum(name).alias(name) for name in _COUNTERS)
        return (
            self._table.read()
            .groupBy("msg_day")
            .agg(*totals, action.alias("last_action"))
        )
