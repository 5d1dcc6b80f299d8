"""Monitor on-time delivery by matching a raw topic against its enriched topic."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from msgflow import session
from msgflow.functions.clock import HOUR, floor_div
from msgflow.operators import delivery
from msgflow.operators.joins import join_spread
from msgflow.sinks.segments import is_in_segment
from msgflow.sinks.tables import BucketedTable, KeyedTable
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.topics import ORIGIN_SCHEMA, Topic
from msgflow.streaming.runs import StreamRun, computed_once

LOG_BUCKET = 6 * HOUR

# AQE coalesces by compressed size, which would put too many of the lookup's short keys in one task.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def answer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table for :func:`start_delivery_monitor`: one row per raw record with an id."""
    schema = f"{ORIGIN_SCHEMA}, message_id bigint, deliveries bigint, first_delivery_ts timestamp"
    return KeyedTable(spark, path, schema, POSITION_COLUMNS)


def start_delivery_monitor(
    raw: Topic,
    enriched: Topic,
    table: KeyedTable,
    run: StreamRun,
    deadline_micros: int = delivery.DELIVERY_DEADLINE,
    bucket_micros: int = LOG_BUCKET,
) -> StreamingQuery:
    """Track how many enriched records match each raw record within the deadline.

    A stream-stream join would need a watermark, which drops late rows, and would pair every send
    with every delivery of a hot id. Instead, both sides are appended to an event log in the
    checkpoint, in time buckets whose width is fixed on the first run. Each batch reads only the
    buckets adjacent to its events and rematches only its own ids near their event times. The
    current batch is already available, so only events from earlier batches are read from the log.
    """
    events = delivery.build_delivery_events(
        raw.read_stream(run), enriched.read_stream(run)
    )
    width = run.remember(raw.spark, "bucket", lambda: bucket_micros)
    micros = col("micros")
    log = BucketedTable(
        raw.spark, run.state_path("log"), events.schema, floor_div(micros, width)
    )
    # An on-time delivery falls in the same slot as its send event or in the next one.
    slot_width = max(deadline_micros, 1)
    slot = floor_div(micros, slot_width).alias("slot")

    def process_batch(batch: DataFrame, label: str) -> None:
        with computed_once(batch):
            bounds = (slot - 1) * slot_width, (slot + 2) * slot_width - 1
            bucket_col = explode(
                sequence(*(floor_div(bound, width) for bound in bounds))
            )
            buckets = [
                bucket for (bucket,) in batch.select(bucket_col).distinct().collect()
            ]
            if not buckets:
                return
            log.append(batch, label)
            lookup_keys = (
                batch.select("message_id", slot, explode(lit([-1, 0, 1])).alias("step"))
                .groupBy("message_id", (col("slot") + col("step")).alias("slot"))
                .agg((F.min("step") < 1).alias("affected"))
            )
            # If this batch's segment was just compacted, its events reappear as duplicates.
            history = log.read(buckets).where(~is_in_segment(label)).select("*", slot)
            prior = join_spread(
                history, lookup_keys, lookup_keys.columns[:2], POSITION_COLUMNS
            ).drop("slot")
            current = batch.where(micros.isNotNull()).withColumn("affected", lit(True))
            with ExitStack() as stack:
                with session.settings(prior.sparkSession, _NO_COALESCE_CONF):
                    stack.enter_context(computed_once(prior))
                matched = delivery.match_deliveries(
                    current.unionByName(prior), deadline_micros
                )
                table.upsert(matched.where("affected"), label)

    return run.each_batch(events, process_batch)
