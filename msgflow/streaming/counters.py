"""Stateful streaming aggregations: distinct id counts and event-time window counts.

All of them use partial aggregation before the shuffle, so a hot key, such as a frequent id or a
busy minute, reaches the state store as one row per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, window
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions import json_values
from msgflow.functions.clock import MINUTE, bucket_start
from msgflow.functions.messages import json_message, parity_counters
from msgflow.operators import parsing
from msgflow.sinks.tables import AppendTable, KeyedTable, SnapshotTable
from msgflow.sources.topics import Topic
from msgflow.streaming.runs import StreamRun, aggregate_with_new_key_flag

_COUNTERS_SCHEMA = "even_counter bigint, odd_counter bigint"


def start_unique_counts(source: Topic, output: Topic, run: StreamRun) -> StreamingQuery:
    """Publish running counts of distinct ids per parity flag, however late duplicates arrive.

    This requires keeping every id in state indefinitely. Each batch looks up only its own ids and
    adds the new ones to the stored totals, so its cost does not grow with the stream's history.
    """
    parsed_df = parsing.with_typed_fields(
        source.read_stream(run),
        message_id=json_values.as_long,
        is_even=json_values.as_flag,
    )
    totals = SnapshotTable(
        source.spark, run.state_path("totals"), f"{_COUNTERS_SCHEMA}, lookups bigint"
    )
    is_new_id = col("is_new") & isnotnull("message_id")
    is_even = col("is_even")

    def publish_totals(updates_df: DataFrame, label: str) -> bool:
        increments_df = updates_df.agg(
            count_if(is_new_id & is_even), count_if(is_new_id & ~is_even), count("*")
        )
        sums = (F.sum(name).alias(name) for name in totals.schema.names)
        was_written = totals.replace(
            totals.read().union(increments_df).agg(*sums), label
        )
        snapshot_df = totals.read().where(col("lookups") > 0).drop("lookups")
        output.publish(snapshot_df.select(json_message("*")), label)
        return was_written

    return run.write_batches(
        aggregate_with_new_key_flag(parsed_df, ["message_id", "is_even"]),
        publish_totals,
        mode="update",
    )


def minute_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_minute_counts`."""
    schema = f"window_start timestamp, {_COUNTERS_SCHEMA}, unflagged bigint"
    return KeyedTable(spark, path, schema, ["window_start"])


def start_minute_counts(
    source: Topic, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert even, odd and unflagged counts per minute. Late rows always update their window."""
    parsed_df = parsing.with_parity_flag(source.read_stream(run))
    by_minute = parsed_df.groupBy(bucket_start("msg_ts", MINUTE).alias("window_start"))
    counts_df = by_minute.agg(*parity_counters(col("flag")))
    return run.write_batches(counts_df, table.upsert, mode="update")


def closed_hour_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`start_closed_hours`."""
    return AppendTable(
        spark, path, f"window_start timestamp, row_count bigint, {_COUNTERS_SCHEMA}"
    )


def start_closed_hours(
    source: Topic, table: AppendTable, run: StreamRun, wait: str = "10 minutes"
) -> StreamingQuery:
    """Append each hourly window's totals once, when the watermark passes the end of the window.

    ``wait`` is the watermark delay. A closed window's state is evicted and later rows are dropped.
    """
    parsed_df = parsing.with_parity_flag(source.read_stream(run)).select(
        "msg_ts", "flag"
    )
    hourly_df = (
        parsed_df.withWatermark("msg_ts", wait)
        .groupBy(window("msg_ts", "1 hour"))
        .agg(count("*").alias("row_count"), *parity_counters(col("flag")))
    )
    return run.write_batches(
        hourly_df.withColumn("window_start", col("window.start")), table.append
    )


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_bad_message_alerts`."""
    schema = "window_start timestamp, row_count bigint, bad_rows bigint, alert boolean"
    return KeyedTable(spark, path, schema, ["window_start"])


def start_bad_message_alerts(
    source: Topic,
    table: KeyedTable,
    run: StreamRun,
    min_rows: int = 20,
    max_percent: int = 10,
) -> StreamingQuery:
    """Count rows without a valid id per sliding window, and flag windows above ``max_percent``.

    Windows span one hour and slide every 15 minutes. An alert requires at least ``min_rows`` rows,
    so a single bad record during low traffic does not trigger one.
    """
    counts_df = (
        parsing.with_message_id(source.read_stream(run))
        .groupBy(window("msg_ts", "1 hour", "15 minutes").start.alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("message_id")).alias("bad_rows"),
        )
    )
    row_count = col("row_count")
    bad_count = col("bad_rows")
    alert = (row_count >= min_rows) & (bad_count * 100 > row_count * max_percent)
    return run.write_batches(
        counts_df.withColumn("alert", alert), table.upsert, mode="update"
    )
