"""Topic storage queries: archiving, compaction, upserts, retention, rekeying and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from msgflow.functions.text import key_text, payload_bytes, payload_text
from msgflow.operators import maintenance
from msgflow.operators.incremental import DailyCounts
from msgflow.operators.joins import join_lookup
from msgflow.operators.offsets import get_partition_bounds
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sinks.archive import Archive
from msgflow.sinks.json_lines import export_json_lines, load_json_lines
from msgflow.sinks.tables import SnapshotTable, stored
from msgflow.sources.paths import checkpointed, create_work_dir
from msgflow.sources.schemas import POSITION_COLUMNS, RECORD_SCHEMA
from msgflow.sources.topics import ORIGIN_SCHEMA


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the inbound stream by day in two runs that share a checkpoint, and read it back."""
    with inputs.playback(spark, "archive") as playback:
        feed = playback.feed_at_random(inputs.records(spark, data_dir, "inbound"), 2)
        archive = Archive(spark, playback.path("archive"))
        for delivery in range(2):
            feed.release(delivery)
            archive.append_stream(
                feed.topic.read_stream(playback.run), playback.run
            ).awaitTermination()
    archived_df = archive.read()
    return archived_df.select(
        "msg_day", *POSITION_COLUMNS, "msg_ts", "ts_type", key_text(), payload_text()
    )


STREAM_ARCHIVE_SQL = f"""
SELECT msg_ts::DATE AS msg_day, partition_id, msg_offset, msg_ts, ts_type, key_text, text AS value
FROM {sql.rows("inbound")}
"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the inbound topic in micro-batches, then compact the resulting small files.

    Returns the row count before compaction and statistics after it, per day and partition.
    """
    with inputs.playback(spark, "compaction") as playback:
        feed = playback.feed_at_random(inputs.records(spark, data_dir, "inbound"))
        archive = Archive(spark, playback.path("archive"))
        run = playback.live_run
        feed.play_to(archive.append_stream(feed.topic.read_stream(run), run))
    group_keys = ["msg_day", "partition_id"]
    before_df = checkpointed(
        archive.read().groupBy(*group_keys).agg(count("*").alias("rows_before"))
    )
    archive.compact()
    compacted_df = archive.read()
    after_df = compacted_df.groupBy(*group_keys).agg(
        count("*").alias("rows_after"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(payload_bytes()).alias("value_bytes"),
    )
    return before_df.join(after_df, group_keys, "left")


ARCHIVE_COMPACTION_SQL = f"""
SELECT * FROM (
    SELECT msg_ts::DATE AS msg_day, partition_id, count(*) AS rows_before
    FROM {sql.rows("inbound")} GROUP BY ALL)
JOIN (
    SELECT msg_ts::DATE AS msg_day, partition_id, count(*) AS rows_after,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        sum(value_bytes)::BIGINT AS value_bytes
    FROM {sql.records("inbound")} GROUP BY ALL) USING (msg_day, partition_id)
"""


def daily_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily counts incrementally: the lower half of each enriched partition, then the rest."""
    records = inputs.records(spark, data_dir, "enriched")
    offset = col("msg_offset")
    lower_half_df = join_lookup(
        records, get_partition_bounds(records), ["partition_id"]
    ).where(offset - col("begin_offset") < col("end_offset") - offset)
    daily_counts = DailyCounts(spark, create_work_dir(spark, "daily-counts"))
    daily_counts.load(lower_half_df)
    daily_counts.load(records)
    return daily_counts.read()


DAILY_COUNTS_INCREMENTAL_SQL = f"""
SELECT msg_ts::DATE AS msg_day, {sql.PARITY_COUNTERS}, count(*) FILTER (flag IS NULL) AS unflagged,
    CASE WHEN bool_and(in_first) THEN 'kept' WHEN bool_or(in_first) THEN 'updated'
        ELSE 'inserted' END AS last_action
FROM (SELECT *, 2 * msg_offset::HUGEINT
        <= min(msg_offset::HUGEINT) OVER part + max(msg_offset) OVER part AS in_first
    FROM {sql.with_parsed_payload(sql.records("enriched"))} WINDOW part AS (PARTITION BY partition_id))
GROUP BY 1
"""


def merge_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the inbound topic into a copy of the stored messages, one row per id."""
    work_dir = create_work_dir(spark, "merge")
    store = SnapshotTable(spark, f"{work_dir}/store", maintenance.MERGED_MESSAGE_SCHEMA)
    maintenance.merge_into_store(
        inputs.records(spark, data_dir, "inbound"),
        inputs.table(spark, data_dir, "stored_messages"),
        store,
        SnapshotTable(spark, f"{work_dir}/quarantine", RECORD_SCHEMA),
    )
    return store.read()


MERGE_MESSAGE_STORE_SQL = f"""
WITH candidates AS (
    SELECT id AS message_id, text, msg_ts AS new_ts FROM {sql.with_parsed_payload(sql.rows("inbound"))}
    WHERE id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1),
merged AS (
    SELECT *, CASE WHEN was_stored IS NULL THEN 'inserted'
        WHEN new_ts > coalesce(msg_ts, '-infinity') THEN 'updated' ELSE 'kept' END AS last_action
    FROM (SELECT * REPLACE ({sql.utc("msg_ts")}), true AS was_stored FROM stored_messages)
    FULL JOIN candidates USING (message_id))
SELECT message_id, if(last_action = 'kept', value, text) AS value,
    if(last_action = 'kept', msg_ts, new_ts) AS msg_ts, last_action
FROM merged
"""


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the enriched topic into a table, keeping the earliest record for each id."""
    deduplicated_df = maintenance.deduplicate_by_id(
        inputs.records(spark, data_dir, "enriched")
    )
    return stored(deduplicated_df, create_work_dir(spark, "deduped"))


DEDUPE_MESSAGES_SQL = f"""
SELECT partition_id, msg_offset, msg_ts, id AS message_id, text AS value,
    if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS copies
FROM {sql.with_parsed_payload(sql.records("enriched"))}
QUALIFY id IS NULL
    OR row_number() OVER (PARTITION BY id ORDER BY msg_ts, partition_id, msg_offset) = 1
"""


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to an inbound topic copy, keeping records unread by ``enricher``."""
    return maintenance.apply_retention(
        inputs.records(spark, data_dir, "inbound"),
        inputs.table(spark, data_dir, "offset_commits"),
        "enricher",
        inputs.create_output_topic(spark, "trimmed"),
    )


RETENTION_PURGE_SQL = f"""
WITH aged AS (
    SELECT partition_id, msg_offset,
        msg_ts >= max(msg_ts) OVER () - INTERVAL 7 DAY AS recent FROM {sql.records("inbound")}),
judged AS (
    SELECT *, NOT bool_or(recent) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS expired,
        expired AND coalesce(msg_offset < committed_offset, false) AS gone
    FROM aged
    LEFT JOIN (FROM {sql.LATEST_COMMITS} WHERE group_id = 'enricher') USING (partition_id))
SELECT partition_id, count(*) FILTER (gone) AS removed, count(*) FILTER (NOT gone) AS kept,
    count(*) FILTER (expired AND NOT gone) AS held_back,
    min(msg_offset) FILTER (NOT gone) AS first_kept_offset
FROM judged GROUP BY partition_id
"""


def rekey_by_message_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the inbound topic by id into 32 partitions and return the old and new positions."""
    output, quarantine = (
        inputs.create_output_topic(spark, name) for name in ("rekeyed", "without-id")
    )
    maintenance.rekey_by_id(
        inputs.records(spark, data_dir, "inbound"), output, quarantine
    )
    return output.scan(headers=ORIGIN_SCHEMA).select(
        "headers.*",
        key_text(),
        col("partition_id").alias("new_partition"),
        col("msg_offset").alias("new_offset"),
    )


REKEY_BY_MESSAGE_ID_SQL = f"""
SELECT partition_id, msg_offset, id::VARCHAR AS key_text, (id % 32 + 32) % 32 AS new_partition,
    row_number() OVER (PARTITION BY (id % 32 + 32) % 32
        ORDER BY msg_ts, partition_id, msg_offset) - 1 AS new_offset
FROM {sql.with_parsed_payload(sql.records("inbound"))} WHERE id IS NOT NULL
"""


def json_lines_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inbound topic as JSON Lines and load the files back."""
    export_dir = f"{create_work_dir(spark, 'export')}/lines"
    export_json_lines(inputs.records(spark, data_dir, "inbound"), export_dir)
    return load_json_lines(spark, export_dir)


JSON_LINES_EXPORT_RELOAD_SQL = f"""
SELECT partition_id, msg_offset, msg_ts, key_text, text AS value FROM {sql.rows("inbound")}
"""
