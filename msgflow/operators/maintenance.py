"""Topic maintenance jobs: upsert into a table, deduplicate, apply retention, replay and rekey."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from msgflow.functions.clock import DAY
from msgflow.functions.text import payload_text
from msgflow.operators import ordered
from msgflow.operators.consumers import get_latest_commits
from msgflow.operators.joins import join_lookup
from msgflow.operators.offsets import filter_from_offsets, get_time_range
from msgflow.operators.parsing import filter_valid_ids, with_message_id
from msgflow.operators.records import count_records, deduplicate_records
from msgflow.sinks.tables import SnapshotTable
from msgflow.sources.paths import checkpointed, scratch_folder
from msgflow.sources.schemas import (
    POSITION_COLUMNS,
    RECORD_SCHEMA,
    STORED_MESSAGE_SCHEMA,
)
from msgflow.sources.topics import ORIGIN_SCHEMA, FolderTopic, Topic, origin_headers

RETENTION = 7 * DAY
REKEYED_PARTITIONS = 32

REPLAY_HEADERS_SCHEMA = f"{ORIGIN_SCHEMA}, start_offset bigint, msg_ts timestamp"

MERGED_MESSAGE_SCHEMA = StructType(list(STORED_MESSAGE_SCHEMA)).add(
    "last_action", "string"
)

_TIME_ORDER = ("msg_ts", *POSITION_COLUMNS)


def records_without_id(records: DataFrame) -> DataFrame:
    """Return the distinct, unmodified records with no valid message id, for quarantine."""
    return (
        with_message_id(records)
        .where(col("message_id").isNull())
        .select(*RECORD_SCHEMA.names)
        .distinct()
    )


def merge_messages(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest record per id, unless the existing version is at least as recent."""
    latest = F.max(struct(*_TIME_ORDER, payload_text())).alias("new")
    updates = filter_valid_ids(records).groupBy("message_id").agg(latest)
    target = existing.select("message_id", struct("value", "msg_ts").alias("old"))
    is_newer = col("old.msg_ts").isNull() | (col("old.msg_ts") < col("new.msg_ts"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNotNull() & is_newer, "updated")
        .otherwise("kept")
    )

    def merge_column(name: str) -> Column:
        return when(action == "kept", col("old")[name]).otherwise(col("new")[name])

    joined = target.join(updates, "message_id", "full")
    merged = joined.select(
        "message_id", merge_column("value"), merge_column("msg_ts"), action
    )
    return merged.toDF(*MERGED_MESSAGE_SCHEMA.names)


def merge_into_store(
    records: DataFrame,
    existing: DataFrame,
    store: SnapshotTable,
    quarantine: SnapshotTable,
) -> None:
    """Upsert records into ``existing`` (usually ``store.read()``) and publish a new snapshot."""
    quarantine.replace(records_without_id(records))
    store.replace(merge_messages(existing, records))


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Return the earliest record per id with its ``copies`` count, plus all records without an id.

    Records are selected by position and timestamp, so payloads are shuffled only once, for the
    final join.
    """
    metadata = deduplicate_records(with_message_id(records), "msg_ts", "message_id")
    # Group records without an id by position so they do not collapse into one null-key group.
    fallback_keys = [
        when(col("message_id").isNull(), col(name)) for name in POSITION_COLUMNS
    ]
    earliest = metadata.groupBy("message_id", *fallback_keys).agg(
        F.min(struct(*_TIME_ORDER)).alias("first"), count("*").alias("copies")
    )
    payloads = records.select(*POSITION_COLUMNS, "value").dropDuplicates(
        list(POSITION_COLUMNS)
    )
    deduped = earliest.select("first.*", "message_id", "copies").join(
        payloads, list(POSITION_COLUMNS)
    )
    return deduped.select(
        *POSITION_COLUMNS, "msg_ts", "message_id", payload_text(), "copies"
    )


def compute_retention_limits(
    records: DataFrame,
    commits: DataFrame,
    group: str,
    retention_micros: int = RETENTION,
) -> DataFrame:
    """Return each partition's first unexpired offset (``age_limit``) and first offset to retain.

    Age is measured from the topic's latest message. Records that ``group`` has not consumed are
    retained regardless of age, as is any partition where the group has never committed.
    """
    is_recent = unix_micros("msg_ts") >= get_time_range(records)[1] - retention_micros
    offset = col("msg_offset")
    age_limits = records.groupBy("partition_id").agg(
        F.min(offset).alias("begin_offset"),
        coalesce(F.min(when(is_recent, offset)), F.max(offset) + 1).alias("age_limit"),
    )
    group_offsets = get_latest_commits(commits.where(col("group_id") == group))
    start_offset = least("age_limit", coalesce("committed_offset", "begin_offset"))
    return age_limits.join(group_offsets, "partition_id", "left").select(
        "partition_id", "age_limit", start_offset.alias("start_offset")
    )


def apply_retention(
    records: DataFrame,
    commits: DataFrame,
    group: str,
    output: FolderTopic,
    retention_micros: int = RETENTION,
) -> DataFrame:
    """Write the records retained by :func:`compute_retention_limits` to a new topic.

    Return a per-partition report, with retained counts taken from the written output.
    ``held_back`` counts expired records retained only because the group has not consumed them.
    """
    limits = checkpointed(
        compute_retention_limits(records, commits, group, retention_micros)
    )
    output.store(
        filter_from_offsets(records, limits).select(*RECORD_SCHEMA.names).distinct(),
        "trimmed",
    )
    written = join_lookup(output.scan(), limits, ["partition_id"])
    retained_stats = written.groupBy("partition_id").agg(
        count("*").alias("kept"),
        count_if(col("msg_offset") < col("age_limit")).alias("held_back"),
        F.min("msg_offset").alias("first_kept_offset"),
    )
    input_counts = count_records(records, ["partition_id"])
    report = input_counts.join(retained_stats, "partition_id", "left").fillna(
        0, ["kept", "held_back"]
    )
    removed_count = (col("records") - col("kept")).alias("removed")
    return report.select("partition_id", removed_count, *retained_stats.columns[1:])


def replay(records: DataFrame, since_micros: int, output: Topic) -> None:
    """Republish, with their keys, the records a consumer would read after seeking to a timestamp.

    Each partition starts at its first record at or after that timestamp. Older records at higher
    offsets are included, matching broker behaviour. Headers follow ``REPLAY_HEADERS_SCHEMA``.
    """
    recent = records.where(col("msg_ts") >= timestamp_micros(lit(since_micros)))
    start_offsets = recent.groupBy("partition_id").agg(
        F.min("msg_offset").alias("start_offset")
    )
    replayed = filter_from_offsets(records, start_offsets).distinct()
    output.publish(
        replayed.select("msg_key", "value", origin_headers("start_offset", "msg_ts"))
    )


def rekey_by_id(
    records: DataFrame,
    output: FolderTopic,
    quarantine: FolderTopic,
    num_partitions: int = REKEYED_PARTITIONS,
) -> None:
    """Write records to a new topic keyed by id, with each partition in time order from offset 0.

    Idempotent: a rerun completes an interrupted run and otherwise writes nothing.
    """
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    quarantine_partition = -1
    target = coalesce(
        pmod("message_id", lit(num_partitions)), lit(quarantine_partition)
    )
    routed = (
        with_message_id(records)
        .select(*RECORD_SCHEMA.names, "message_id", target.alias("target"))
        .distinct()
    )
    with scratch_folder(records.sparkSession, "rekey") as scratch:
        indexed = ordered.with_row_index(
            routed,
            "place",
            keys=["target"],
            order=_TIME_ORDER,
            scratch=f"{scratch}/sorted",
        )
        rekeyed = indexed.where(col("target") != quarantine_partition).select(
            col("place").alias("msg_offset"),
            col("target").alias("partition_id"),
            lit(output.name).alias("topic"),
            col("message_id").cast("string").cast("binary").alias("msg_key"),
            "value",
            "msg_ts",
            "ts_type",
            origin_headers(),
        )
        without_id = indexed.where(col("target") == quarantine_partition)
        quarantine.store(without_id.select(*RECORD_SCHEMA.names), "rekey")
        output.store(rekeyed, "rekey")
