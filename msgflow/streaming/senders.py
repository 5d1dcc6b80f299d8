"""Stateful streaming jobs keyed by message key. Results do not depend on arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    inline,
    isnull,
    length,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions.clock import DAY, MINUTE, bucket_number, floor_div
from msgflow.functions.text import key_text, payload_bytes, payload_text
from msgflow.operators.parsing import with_message_id
from msgflow.sinks.tables import KeyedTable, SnapshotTable
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.tables import from_rows
from msgflow.sources.topics import Topic
from msgflow.streaming.runs import StreamRun, computed_once

BURST_GAP = 10 * MINUTE

# Offset day indexes so that every timestamp maps to a positive index.
_DAY_BITS = 28
_EPOCH_DAY = 1 << (_DAY_BITS - 1)


def _read_keyed_stream(source: Topic, run: StreamRun) -> DataFrame:
    return source.read_stream(run).where(col("msg_key").isNotNull())


def latest_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_latest_by_key`."""
    schema = "partition_id bigint, key_text string, msg_offset bigint, msg_ts timestamp, value string"
    return KeyedTable(spark, path, schema, ["partition_id", "key_text"])


def start_latest_by_key(
    source: Topic, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Compact the topic by upserting the highest-offset payload for each partition and key.

    A null payload is a tombstone that deletes the key from the table. Its offset stays in the
    state, so a late-arriving older row cannot restore the key.
    """
    latest = (
        _read_keyed_stream(source, run)
        .groupBy("partition_id", key_text())
        .agg(F.max(struct("msg_offset", "msg_ts", payload_text())).alias("latest"))
        .select(
            "partition_id",
            "key_text",
            "latest.*",
            isnull("latest.value").alias("deleted"),
        )
    )
    return run.write_batches(latest, table.upsert, mode="update")


def progress_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table for :func:`start_sender_progress`; read with :func:`flag_silent_senders`."""
    schema = "key_text string, row_count bigint, last_ts timestamp, highest_id bigint, last_id bigint"
    return KeyedTable(spark, path, schema, ["key_text"])


def start_sender_progress(
    source: Topic, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Track each sender's highest and latest message id, which differ if its sequence regresses.

    Rows without a key are grouped under the null key because they also advance event time.
    """
    recency = when(col("message_id").isNotNull(), struct("msg_ts", *POSITION_COLUMNS))
    messages = with_message_id(source.read_stream(run))
    senders = messages.groupBy(key_text()).agg(
        F.count("*").alias("row_count"),
        F.max("msg_ts").alias("last_ts"),
        F.max("message_id").alias("highest_id"),
        max_by("message_id", recency).alias("last_id"),
    )
    return run.write_batches(senders, table.upsert, mode="update")


def flag_silent_senders(progress: DataFrame, silence_micros: int = DAY) -> DataFrame:
    """Flag senders as ``silent`` if inactive for more than ``silence_micros`` of event time.

    The flag is computed at read time because a silent sender has no new rows to trigger an update.
    """
    max_event_micros = progress.agg(F.max(unix_micros("last_ts"))).scalar()
    is_silent = max_event_micros - unix_micros("last_ts") > silence_micros
    return progress.dropna(subset="key_text").withColumn("silent", is_silent)


def _day_index(micros: Column) -> Column:
    return floor_div(micros, DAY) + _EPOCH_DAY


def _burst_bucket() -> Column:
    """Return the bucket id of the smallest aligned power-of-two day range containing the burst.

    The id encodes the range's midpoint. Bursts overlapping a given day fall into a few buckets,
    regardless of their length. A multi-day bucket holds only the bursts that cross its midpoint,
    so at most one per sender.
    """
    first_day, last_day = (
        _day_index(unix_micros(name)) for name in ("first_ts", "last_ts")
    )
    level = when(first_day == last_day, 0).otherwise(
        length(F.bin(first_day.bitwiseXOR(last_day)))
    )
    span_days = call_function("shiftleft", lit(1).cast("long"), level)
    return 2 * (first_day - first_day % span_days) + span_days


def _buckets_for_day(day: int) -> list[int]:
    return [
        2 * (day - day % span) + span for span in (1 << n for n in range(_DAY_BITS + 1))
    ]


def burst_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_sender_bursts`."""
    schema = (
        "key_text string, first_ts timestamp, last_ts timestamp, "
        "row_count bigint, value_bytes bigint"
    )
    keys = ["key_text", "first_ts", "last_ts"]
    return KeyedTable(spark, path, schema, keys, bucket=_burst_bucket())


def start_sender_bursts(
    source: Topic, table: KeyedTable, run: StreamRun, gap_micros: int = BURST_GAP
) -> StreamingQuery:
    """Sessionize each sender's messages into bursts, splitting on gaps over ``gap_micros``.

    Spark's session windows either drop late rows or emit every session after each batch. Instead,
    the output table serves as the state, kept in sync with the checkpoint by batch labels. Each
    batch reads only the days near its own rows and replaces the bursts it extends or merges.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        # Rows less than a gap apart always share a burst, so pre-aggregating into buckets of that
        # width reduces even the busiest sender to a few rows per hour before the shuffle.
        partial_bursts = batch.groupBy(
            "key_text", bucket_number("msg_ts", gap_micros)
        ).agg(
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
            F.count("*").alias("row_count"),
            F.sum("value_bytes").alias("value_bytes"),
        )
        with computed_once(partial_bursts.select(*table.schema.names)) as new_bursts:
            table.upsert(_get_changed_bursts(new_bursts, table, gap_micros), label)

    messages = _read_keyed_stream(source, run).select(
        key_text(), "msg_ts", payload_bytes()
    )
    return run.each_batch(messages, process_batch)


def _get_changed_bursts(
    new_df: DataFrame, table: KeyedTable, gap_micros: int
) -> DataFrame:
    first = unix_micros("first_ts")
    last = unix_micros("last_ts")
    day_col = explode(
        sequence(_day_index(first - gap_micros), _day_index(last + gap_micros))
    )
    days = new_df.select(day_col).distinct().collect()
    existing_df = table.read(
        {bucket for (day,) in days for bucket in _buckets_for_day(day)},
        lambda df: df.join(
            new_df.select("key_text").distinct(), "key_text", "left_semi"
        ),
    )
    bursts = new_df.withColumn("is_new", lit(True)).union(
        existing_df.select("*", lit(False))
    )

    sender_window = Window.partitionBy("key_text").orderBy("first_ts", "is_new")
    gap = first - F.max(last).over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_window = Window.partitionBy("key_text", "start")
    merged = (
        bursts.withColumn("opens", coalesce(gap > gap_micros, lit(True)))
        .withColumn(
            "start", F.max(when(col("opens"), col("first_ts"))).over(sender_window)
        )
        .withColumns(
            {
                "end": F.max("last_ts").over(burst_window),
                "row_count": F.sum("row_count").over(burst_window),
                "value_bytes": F.sum("value_bytes").over(burst_window),
                "changed": F.max("is_new").over(burst_window),
            }
        )
    )

    def build_change(
        condition: Column, start_col: str, end_col: str, deleted: bool
    ) -> Column:
        bounds = col(start_col).alias("first_ts"), col(end_col).alias("last_ts")
        return when(condition, struct(*bounds, lit(deleted).alias("deleted")))

    is_superseded = (col("first_ts") > col("start")) | (col("last_ts") < col("end"))
    changes = array(
        build_change(col("opens"), "start", "end", deleted=False),
        build_change(
            is_superseded & ~col("is_new"), "first_ts", "last_ts", deleted=True
        ),
    )
    summary_cols = ("key_text", "row_count", "value_bytes")
    return merged.where("changed").select(*summary_cols, inline(array_compact(changes)))


def hot_key_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table for :func:`start_hot_keys`."""
    return SnapshotTable(spark, path, "key_text string, estimated_rows bigint")


def start_hot_keys(
    source: Topic,
    table: SnapshotTable,
    run: StreamRun,
    share: float = 0.005,
    counters: int = 1000,
) -> StreamingQuery:
    """Report every key that accounts for at least ``share`` of keyed rows, using bounded state.

    The state is a Misra-Gries summary, merged with each batch as in Agarwal et al., "Mergeable
    Summaries" (2012). Over n rows it undercounts a key by at most n / (counters + 1), so keys
    within that error bound of the threshold may also be reported.
    """
    spark = source.spark
    summary = SnapshotTable(spark, run.state_path("summary"), table.schema)

    def process_batch(batch: DataFrame, label: str) -> None:
        # The null key holds the total row count; it sorts first and is never decremented.
        counts = batch.rollup("key_text").agg(F.count("*").alias("estimated_rows"))
        combined = counts.union(summary.read())
        merged = combined.groupBy("key_text").agg(F.sum("estimated_rows").alias("rows"))
        top_counts = dict(
            merged.orderBy(desc("rows"), "key_text").limit(counters + 2).collect()
        )
        total = top_counts.pop(None, 0)
        cutoff = min(top_counts.values()) if len(top_counts) > counters else 0
        entries = [
            (key, count - cutoff) for key, count in top_counts.items() if count > cutoff
        ]
        summary.replace(
            from_rows(spark, [(None, total), *entries], summary.schema).coalesce(1),
            label,
        )

        summary_df = summary.read()
        estimate = col("estimated_rows")
        threshold = summary_df.agg(F.max(estimate)).scalar() * (
            share - 1 / (counters + 1)
        )
        table.replace(
            summary_df.dropna(subset="key_text").where(estimate >= threshold), label
        )

    return run.each_batch(
        _read_keyed_stream(source, run).select(key_text()), process_batch
    )
