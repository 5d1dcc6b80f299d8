"""Read a topic's full backlog in bounded batches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright

from msgflow.functions.clock import floor_div
from msgflow.functions.text import payload_text
from msgflow.operators import ordered
from msgflow.operators.joins import join_lookup
from msgflow.operators.offsets import OFFSET_RANGE_SCHEMA, filter_from_offsets
from msgflow.operators.records import count_records, deduplicate_records
from msgflow.sinks.tables import AppendTable, SnapshotTable
from msgflow.sources.paths import checkpointed
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.topics import ORIGIN_SCHEMA, KafkaTopic, Topic
from msgflow.streaming.runs import StreamRun, parse_batch_number

RECORDS_PER_BATCH = 100

# Per-partition progress: the end offset, the number of records read and the last non-empty batch.
_CURSOR_SCHEMA = (
    "partition_id bigint, end_offset bigint, records bigint, batch_no bigint"
)

# Each planned range lies within one offset bucket (`stretch`), which limits the range join fan-out.
_PLAN_SCHEMA = f"{OFFSET_RANGE_SCHEMA}, records bigint, batch_no bigint, stretch bigint"
_OFFSET_BUCKET_BITS = 10


class OutOfOrderOffsets(RuntimeError):
    """Raised when new records appear below an offset that has already been consumed."""


def batch_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`catch_up`: each record as text, with its batch number."""
    return AppendTable(spark, path, f"{ORIGIN_SCHEMA}, value string, batch_no bigint")


def catch_up(
    source: Topic, output: AppendTable, checkpoint: str, limit: int = RECORDS_PER_BATCH
) -> None:
    """Read from the earliest to the current end offset, at most ``limit`` records per batch.

    Each partition is read in offset order, and no consumer group offsets are committed. A later run
    from the same checkpoint reads only new records. The Kafka source enforces the limit itself.
    Files can have any size and order, so for a folder topic the batches are planned from partitions
    and offsets alone, then published in a single write with each record tagged by batch number.
    """
    run = StreamRun(checkpoint, drain=True, start="earliest", batch_limit=limit)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        numbered_df = batch_df.withColumn(
            "batch_no", lit(parse_batch_number(label)).cast("long")
        )
        output.append(
            deduplicate_records(numbered_df, payload_text(), "batch_no"), label
        )

    if isinstance(source, KafkaTopic):
        run.each_batch(source.read_stream(run), write_batch).awaitTermination()
        return

    spark = source.spark
    job_id = run.job_id(source.spark)
    cursors = SnapshotTable(spark, run.state_path("cursors"), _CURSOR_SCHEMA)
    plan = SnapshotTable(spark, run.state_path("plan"), _PLAN_SCHEMA)
    # Replay any plan left incomplete by a crash first, under its original label.
    is_new_plan = False
    while not is_new_plan:
        records, label = source.read(), f"plan-{cursors.versions()}"
        is_new_plan = plan.versions() == cursors.versions()
        if is_new_plan:
            plan.replace(_plan_batches(records, cursors.read(), limit), label)
        plan_df = plan.read()
        range_count, bucketed_count = plan_df.agg(count("*"), count("stretch")).first()
        if bucketed_count < range_count:
            raise ValueError(
                "an older version left this checkpoint mid-run, and has to finish it"
            )
        if range_count:
            output.append(_planned_records(records, plan_df), f"{job_id}-{label}")
        grouped = (
            cursors.read()
            .union(plan_df.select(*cursors.schema.names))
            .groupBy("partition_id")
        )
        updated_cursors_df = grouped.agg(
            F.max("end_offset"), F.sum("records"), F.max("batch_no")
        )
        cursors.replace(updated_cursors_df.toDF(*cursors.schema.names), label)


def _offset_bucket() -> Column:
    return shiftright("msg_offset", _OFFSET_BUCKET_BITS).alias("stretch")


def _planned_records(records: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Return the records in the planned offset ranges as text, with their ``batch_no``."""
    starts_df = plan_df.groupBy("partition_id").agg(
        F.min("start_offset").alias("start_offset")
    )
    unread_df = filter_from_offsets(records, starts_df).select(
        *POSITION_COLUMNS, "value", _offset_bucket()
    )
    in_range = col("msg_offset").between(col("start_offset"), col("end_offset") - 1)
    numbered_df = unread_df.join(plan_df, ["partition_id", "stretch"]).where(in_range)
    return deduplicate_records(numbered_df, payload_text(), "batch_no")


def _plan_batches(records: DataFrame, cursors_df: DataFrame, limit: int) -> DataFrame:
    """Assign unread records to batches in partition and offset order, and return their ranges."""
    progress_df = cursors_df.select(
        "partition_id", "end_offset", col("records").alias("read")
    )
    offsets_df = join_lookup(
        records.select(*POSITION_COLUMNS), progress_df, ["partition_id"], "left"
    )
    is_unread = coalesce(col("msg_offset") >= col("end_offset"), lit(True))
    offsets_df = offsets_df.withColumn("is_unread", is_unread)
    counts_df = checkpointed(
        count_records(offsets_df, ["partition_id", "is_unread", "read"])
    )
    if out_of_order := counts_df.where(
        ~col("is_unread") & (col("records") > col("read"))
    ).first():
        raise OutOfOrderOffsets(
            f"partition {out_of_order.partition_id} has new records below its cursor"
        )

    preceding_count = F.sum("records").over(Window.orderBy("partition_id")) - col(
        "records"
    )
    partitions_df = counts_df.where("is_unread").select(
        "partition_id", preceding_count.alias("earlier")
    )
    ranked_df = ordered.with_running_aggregates(
        deduplicate_records(offsets_df.where("is_unread")),
        {"rank": ordered.total(lit(1))},
        keys=["partition_id"],
        order=col("msg_offset"),
        block_bits=ordered.OFFSET_BLOCK_BITS,
    )
    next_batch_no = cursors_df.agg(coalesce(F.max("batch_no") + 1, lit(0))).first()[0]
    batch_no = floor_div(col("earlier") + col("rank") - 1, limit) + next_batch_no
    joined_df = join_lookup(ranked_df, partitions_df, ["partition_id"])
    return joined_df.groupBy(
        "partition_id", batch_no.alias("batch_no"), _offset_bucket()
    ).agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("records"),
    )
