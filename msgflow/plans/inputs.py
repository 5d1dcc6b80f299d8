"""Read the tables in a data directory as DataFrames or replay them as streams."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from msgflow import session
from msgflow.operators import offsets
from msgflow.sinks.parquet import parquet_writer
from msgflow.sources import schemas
from msgflow.sources.paths import scratch_folder, create_work_dir
from msgflow.sources.tables import read_parquet_with_schema
from msgflow.sources.topics import FolderTopic
from msgflow.streaming.feed import Feed
from msgflow.streaming.runs import StreamRun

TOPICS = ("inbound", "upstream", "enriched", "mirror")

# Number of micro-batches used to replay a stored topic.
NUM_BATCHES = 3

_MIN_ROWS_PER_FILE = 20_000

_SIDE_TABLES = {
    "offset_commits": schemas.COMMIT_SCHEMA,
    "consumer_groups": schemas.CONSUMER_GROUP_SCHEMA,
    "stored_messages": schemas.STORED_MESSAGE_SCHEMA,
    "phrases": schemas.PHRASE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def topic_path(data_dir: str, topic: str) -> str:
    return table_path(data_dir, f"{topic}_records")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an auxiliary table with its declared schema."""
    return read_parquet_with_schema(
        spark, table_path(data_dir, name), _SIDE_TABLES[name]
    )


def records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the records of one of the ``TOPICS``."""
    return read_parquet_with_schema(
        spark, topic_path(data_dir, topic), schemas.RECORD_SCHEMA
    )


def read_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    """Read and union several topics, setting ``topic`` to the name each is stored under."""
    topic_dfs = (
        records(spark, data_dir, name).withColumn("topic", lit(name)) for name in topics
    )
    return reduce(DataFrame.union, topic_dfs)


@dataclass
class StreamReplay:
    """Run settings, sources and output directory for replaying stored records as a stream."""

    spark: SparkSession
    run: StreamRun
    folder: str
    scratch: str

    def source(self, data_dir: str, topic: str) -> FolderTopic:
        """Return a stored topic and set the run's batch limit to read it in several batches.

        The table is streamed in place unless it has fewer files than batches, in which case it is
        first copied into smaller files.
        """
        source = FolderTopic(self.spark, topic_path(data_dir, topic))
        num_files = len(source.scan().inputFiles())
        if num_files < NUM_BATCHES:
            source = _split_topic_files(source, f"{self.scratch}/{topic}")
            num_files = len(source.scan().inputFiles())
        batch_limit = max(math.ceil(num_files / NUM_BATCHES), self.run.batch_limit or 1)
        self.run = replace(self.run, batch_limit=batch_limit)
        return source

    def feed(self, df: DataFrame, batch_id: Column) -> Feed:
        """Create a source that emits rows only when the caller releases their batch."""
        return Feed(self.spark, f"{self.scratch}/feed").load(df, batch_id)

    def feed_at_random(self, df: DataFrame, num_batches: int = NUM_BATCHES) -> Feed:
        """Create a feed whose batches mix rows across timestamps and partitions."""
        return self.feed(df, assign_arbitrary_batch(num_batches))

    def feed_by_arrival(self, df: DataFrame) -> Feed:
        """Create a feed that follows broker order: batched by arrival period, in offset order."""
        min_ts, max_ts = offsets.get_time_range(df)
        boundaries = [
            min_ts + (max_ts - min_ts) * n // NUM_BATCHES for n in range(1, NUM_BATCHES)
        ]
        return self.feed(offsets.with_arrival_period(df, boundaries), col("period"))

    @property
    def live_run(self) -> StreamRun:
        """Run settings for a query that runs until stopped, with a zero trigger interval."""
        return replace(self.run, drain=False, interval="0 seconds")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def output(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, self.path(name)).create()


def assign_arbitrary_batch(num_batches: int) -> Column:
    """Hash each record into one of ``num_batches`` batches, ignoring time and offset order."""
    return pmod(F.hash(*schemas.POSITION_COLUMNS), lit(num_batches))


def _split_topic_files(source: FolderTopic, path: str) -> FolderTopic:
    """Copy the topic into an equal number of files per batch, at most one per core."""
    df = source.read()
    num_rows = max(df.count(), 1)
    num_cores = source.spark.sparkContext.defaultParallelism
    num_files = NUM_BATCHES * min(
        num_rows // (NUM_BATCHES * _MIN_ROWS_PER_FILE) + 1, num_cores
    )
    parquet_writer(df).option(
        "maxRecordsPerFile", math.ceil(num_rows / num_files)
    ).save(path)
    return FolderTopic(source.spark, path)


@contextmanager
def playback(spark: SparkSession, purpose: str) -> Iterator[StreamReplay]:
    """Yield a replay that processes all available input from the earliest offset.

    Staged input is deleted on exit; outputs are retained.
    """
    work_dir = create_work_dir(spark, purpose)
    run = StreamRun(f"{work_dir}/checkpoint", drain=True, start="earliest")
    with (
        session.settings(spark, session.get_default_conf(spark)),
        scratch_folder(spark, f"{purpose}-input") as staging_dir,
    ):
        yield StreamReplay(spark, run, work_dir, staging_dir)


def create_output_topic(spark: SparkSession, name: str) -> FolderTopic:
    """Create an empty folder topic for a batch job's output."""
    return FolderTopic(spark, f"{create_work_dir(spark, name)}/{name}").create()


def union_with_labels(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each one's keyword name."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
