"""Spark session configuration defaults and temporary overrides."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# An aggregation task holds all its grouping keys in memory, at 100 to 300 bytes per key.
KEYS_PER_TASK = 500_000

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Spark's default, INT96, is slower to write and has no statistics for data skipping.
_COMMON_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Use RocksDB: per-sender or per-id state outgrows the executor heap, where Spark keeps it by default.
_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Local files are cheap to open, so even small ones are worth splitting. The default checkpoint
# file manager is replaced because it spawns a shell for every rename on a local disk.
_LOCAL_CONF = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within the block and restore the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_conf_for_keys(spark: SparkSession, keys: int) -> dict[str, str]:
    """Return settings that bound task size for an aggregation over ``keys`` distinct keys.

    Spark sizes tasks by compressed bytes and would assign ten million short keys to one task.
    Unlike ``repartition``, these settings allow map-side aggregation of hot keys before the shuffle.
    """
    num_tasks = max(
        math.ceil(keys / KEYS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    shuffle_partitions = max(
        num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # The shortest keys take about 8 bytes each in a shuffle; longer keys mean fewer keys per task.
    task_bytes = 8 * KEYS_PER_TASK
    return {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(task_bytes // 4),
    }


def get_default_conf(spark: SparkSession) -> dict[str, str]:
    """Return the default job settings, excluding any the user has already set."""
    if is_local(spark):
        # Stateful shuffles are not coalesced, so 200 partitions would write 200 files per batch.
        partitions = str(spark.sparkContext.defaultParallelism)
        defaults = {
            **_COMMON_CONF,
            **_LOCAL_CONF,
            "spark.sql.shuffle.partitions": partitions,
        }
    else:
        defaults = {**_COMMON_CONF, **_CLUSTER_CONF}
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
