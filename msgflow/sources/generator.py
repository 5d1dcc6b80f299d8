"""Producer that generates sequentially numbered messages as input for the other jobs."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from msgflow.functions.clock import floor_div
from msgflow.functions.messages import raw_message
from msgflow.sources.topics import Topic

# By default the producer sends ten chunks of a hundred messages, two seconds apart.
MESSAGE_COUNT = 1000
CHUNK_SIZE = 100
PAUSE_SECONDS = 2.0

_MESSAGES_PER_TASK = 250_000


def generate_messages(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Generate keyless messages with IDs ``first`` to ``last`` (inclusive) on the executors."""
    target_partitions = max(last - first, 0) // _MESSAGES_PER_TASK + 1
    num_partitions = min(target_partitions, 16 * spark.sparkContext.defaultParallelism)
    ids_df = spark.range(first, last + 1, numPartitions=num_partitions)
    return ids_df.select(raw_message(col("id")).alias("value"))


def chunk_index(message_id: Column, chunk_size: int = CHUNK_SIZE) -> Column:
    """Return the zero-based index of the chunk that contains a generated message."""
    return floor_div(message_id - 1, chunk_size)


def generate(
    output: Topic,
    count: int = MESSAGE_COUNT,
    chunk_size: int = CHUNK_SIZE,
    pause_seconds: float = PAUSE_SECONDS,
) -> None:
    """Publish messages with IDs 1 to ``count``.

    If ``pause_seconds`` is positive, chunks are published separately to throttle the input to
    consumers. If it is zero, all messages are published in a single parallel write.
    """
    if count < 0 or chunk_size < 1 or pause_seconds < 0:
        raise ValueError(
            "count and pause must not be negative, and chunks must not be empty"
        )
    batch_size = chunk_size if pause_seconds else max(count, 1)
    for first in range(1, count + 1, batch_size):
        if first > 1:
            time.sleep(pause_seconds)
        output.publish(
            generate_messages(output.spark, first, min(first + batch_size - 1, count))
        )
