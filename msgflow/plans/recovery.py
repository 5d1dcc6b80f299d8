"""Recovery drills that stop or crash a job mid-stream and then restart it.

Each returns the final output, which must match that of an uninterrupted run.
"""

import logging
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions.text import payload_text
from msgflow.operators.consumers import get_latest_commits
from msgflow.operators.enrichment import ENRICHED_FIELDS, with_enriched_fields
from msgflow.operators.incremental import BacklogEnricher
from msgflow.operators.joins import join_lookup
from msgflow.operators.offsets import get_time_range
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sinks.commits import CommitLog
from msgflow.sinks.writers import FolderClientOutput
from msgflow.sources.paths import checkpointed, create_work_dir
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.tables import from_rows
from msgflow.sources.topics import ORIGIN_SCHEMA
from msgflow.streaming import flow
from msgflow.streaming.control import ManagedStopFile, Shutdown, supervise
from msgflow.streaming.groups import start_group_enrich, takeover_offsets
from msgflow.streaming.relays import start_copy
from msgflow.streaming.runs import StreamRun, parse_batch_number

log = logging.getLogger(__name__)


def _in_later_half(records: DataFrame) -> Column:
    min_ts, max_ts = get_time_range(records)
    return unix_micros("msg_ts") > (min_ts + max_ts) // 2


def _later_half_sql(topic: str) -> str:
    return f"""2 * epoch_us(msg_ts) >
        (SELECT min(epoch_us(msg_ts)) + max(epoch_us(msg_ts)) FROM {topic}_records)"""


def stream_copy_stop_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy half of the inbound topic, stop via a stop file as the rest arrives, then restart."""
    with inputs.playback(spark, "stop-file") as replay, ManagedStopFile(
        spark, replay.run
    ) as stop_file:
        feed = replay.feed_at_random(inputs.records(spark, data_dir, "inbound"), 2)
        output = replay.output("copy")

        feed.release(0)
        query = start_copy(feed.topic, output, replay.live_run)
        query.processAllAvailable()
        stop_file.path.write_json("recovery drill")
        feed.release(1)
        supervise([query], stop_file)

        supervise([start_copy(feed.topic, output, replay.run)], stop_file)
    return output.scan().select(payload_text())


def stream_copy_shutdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the inbound topic, shut down just as more input arrives, then restart twice."""
    with inputs.playback(spark, "shutdown") as replay:
        feed = replay.feed_at_random(inputs.records(spark, data_dir, "inbound"), 3)
        output = replay.output("copy")
        shutdown = Shutdown()

        feed.release(0)
        query = start_copy(feed.topic, output, replay.live_run)
        query.processAllAvailable()
        feed.release(1)
        shutdown.request()
        supervise([query], shutdown)

        feed.release(2)
        for _ in range(2):
            supervise([start_copy(feed.topic, output, replay.run)])
    return output.scan().select(payload_text())


COPIED_PAYLOADS_SQL = f"SELECT text AS value FROM {sql.rows('inbound')}"


def stream_start_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a copy job from the latest offsets, halfway through the inbound topic's time range.

    The job copies every later row, whether it arrives while the job is running or stopped.
    """
    records_df = inputs.records(spark, data_dir, "inbound")
    with inputs.playback(spark, "start-latest") as replay:
        batch_id = when(
            _in_later_half(records_df), inputs.assign_arbitrary_batch(2) + 1
        ).otherwise(0)
        feed = replay.feed(records_df, batch_id)
        output = replay.output("copy")
        run = replace(replay.run, start="latest")

        feed.release(0)
        query = start_copy(
            feed.topic, output, replace(run, drain=False), with_origin=True
        )
        feed.release(1)
        query.processAllAvailable()
        query.stop()

        feed.release(2)
        start_copy(feed.topic, output, run, with_origin=True).awaitTermination()
    return output.scan(headers=ORIGIN_SCHEMA).select("headers.*", payload_text())


STREAM_START_LATEST_SQL = f"""
SELECT partition_id, msg_offset, text AS value FROM {sql.rows("inbound")}
WHERE {_later_half_sql("inbound")}
"""


class _CrashInjector:
    """Sink placed between two outputs that fails the job once, in a batch after the first."""

    def __init__(self) -> None:
        self.has_crashed = False

    def publish(self, messages_df: DataFrame, label: str | None = None) -> bool:
        if not self.has_crashed and parse_batch_number(label) > 0:
            self.has_crashed = True
            raise RuntimeError("recovery drill: planned crash between the two outputs")
        return True


def enrich_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the enrich job between its two writes, restart it and count payload copies per sink."""
    with inputs.playback(spark, "crash") as replay:
        source = replay.source(data_dir, "inbound")
        crash_injector = _CrashInjector()
        primary = replay.output("primary")
        manual = replay.output("manual")
        outputs = [primary, crash_injector, FolderClientOutput(manual)]
        try:
            flow.start_enrich(
                source, outputs, replay.run, "declared"
            ).awaitTermination()
        except StreamingQueryException:
            if not crash_injector.has_crashed:
                raise
            log.warning(
                "the enrich job crashed between its outputs as planned; restarting it"
            )
            flow.start_enrich(
                source, outputs, replay.run, "declared"
            ).awaitTermination()
    output_df = inputs.union_with_labels(
        "sink", primary=primary.scan(), manual=manual.scan()
    )
    return output_df.groupBy("sink", payload_text()).agg(count("*").alias("copies"))


ENRICH_CRASH_RESTART_SQL = f"""
SELECT unnest(['primary', 'manual']) AS sink, *
FROM (SELECT {sql.ENRICHED_JSON} AS value, count(*) AS copies
    FROM {sql.with_parsed_payload(sql.rows("inbound"))} GROUP BY 1)
"""


def counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched topic in three runs that share a checkpoint.

    The runs read the earlier half, the later half and no new input, respectively.
    Returns the cumulative totals and the input row count for each run.
    """
    records_df = inputs.records(spark, data_dir, "enriched")
    run_stats = []
    with inputs.playback(spark, "counts-restart") as replay:
        feed = replay.feed(records_df, when(_in_later_half(records_df), 2).otherwise(1))
        output = replay.output("snapshots")
        for run_no in (1, 2, 3):
            feed.release(run_no)
            query = flow.start_counts(feed.topic, output, replay.run)
            query.awaitTermination()
            rows_read = sum(progress.numInputRows for progress in query.recentProgress)
            if totals := flow.get_latest_snapshot(output.scan()).first():
                run_stats.append(
                    (run_no, totals.even_counter, totals.odd_counter, rows_read)
                )
    schema_ddl = "run_no int, even_counter bigint, odd_counter bigint, rows_read bigint"
    return from_rows(spark, run_stats, StructType.fromDDL(schema_ddl))


COUNTS_RESTART_SQL = f"""
WITH flagged AS (
    SELECT flag, CASE WHEN {_later_half_sql("enriched")} THEN 2 ELSE 1 END AS read_in
    FROM {sql.with_parsed_payload(sql.rows("enriched"))})
SELECT run_no, {sql.PARITY_COUNTERS}, count(*) FILTER (read_in = run_no) AS rows_read
FROM flagged JOIN (VALUES (1), (2), (3)) runs(run_no) ON read_in <= run_no GROUP BY run_no
"""


def enrich_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog of the stopped ``enricher`` consumer group; a second run is a no-op."""
    records_df = inputs.records(spark, data_dir, "inbound")
    commits_df = inputs.table(spark, data_dir, "offset_commits")
    job = BacklogEnricher(spark, create_work_dir(spark, "resume"))
    output = inputs.create_output_topic(spark, "enriched")
    for _ in range(2):
        job.run(records_df, commits_df, output)
    return output.scan(headers=ORIGIN_SCHEMA).select("headers.*", payload_text())


ENRICH_RESUME_FROM_COMMITS_SQL = f"""
SELECT partition_id, msg_offset, {sql.ENRICHED_JSON} AS value
FROM {sql.with_parsed_payload(sql.records("inbound"))}
LEFT JOIN (FROM {sql.LATEST_COMMITS} WHERE group_id = 'enricher') USING (partition_id)
QUALIFY committed_offset IS NULL OR msg_offset >= committed_offset
    OR committed_offset > max(msg_offset) OVER (PARTITION BY partition_id) + 1
"""


def stream_group_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the ``enricher`` consumer group to the enrich stream, using only committed offsets.

    The job is stopped as the second half of the backlog arrives, then restarted twice, each time
    with a new checkpoint. Returns both outputs with each partition's start and committed offsets.
    """
    records_df = inputs.records(spark, data_dir, "inbound")
    prior_commits_df = inputs.table(spark, data_dir, "offset_commits")
    start_offsets_df = checkpointed(
        takeover_offsets(records_df, prior_commits_df, "enricher")
    )
    offset = col("msg_offset")
    start_offset = col("start_offset")
    # End the first batch at or past the backlog midpoint so that it reaches the committed offset.
    is_past_midpoint = offset - start_offset >= col("end_offset") - 1 - offset
    split_offsets = join_lookup(records_df, start_offsets_df, ["partition_id"]).groupBy(
        "partition_id"
    )
    split_offsets = split_offsets.agg(
        F.min(when(is_past_midpoint, offset)).alias("cut")
    )

    with inputs.playback(spark, "takeover") as replay:
        batch_id = when(offset > col("cut"), 1).otherwise(0)
        feed = replay.feed(
            join_lookup(records_df, split_offsets, ["partition_id"]), batch_id
        )
        outputs = {sink: replay.output(sink) for sink in ("primary", "manual")}
        commit_log = CommitLog(spark, replay.path("commits"), "enricher")

        def start_with_new_checkpoint(run: StreamRun) -> StreamingQuery:
            run = replace(
                run, checkpoint=create_work_dir(spark, "checkpoint", replay.scratch)
            )
            return start_group_enrich(
                feed.topic, [*outputs.values()], run, commit_log, prior_commits_df
            )

        feed.release(0)
        query = start_with_new_checkpoint(replay.live_run)
        query.processAllAvailable()
        feed.release(1)
        query.stop()
        for _ in range(2):
            start_with_new_checkpoint(replay.run).awaitTermination()

    output_df = inputs.union_with_labels(
        "sink",
        **{sink: topic.scan(headers=ORIGIN_SCHEMA) for sink, topic in outputs.items()},
    )
    messages_df = with_enriched_fields(output_df.select("sink", "headers.*", "value"))
    progress_df = start_offsets_df.join(
        get_latest_commits(commit_log.read()), "partition_id"
    )
    return join_lookup(messages_df, progress_df, ["partition_id"]).select(
        "sink",
        *POSITION_COLUMNS,
        "start_offset",
        *ENRICHED_FIELDS,
        payload_text(),
        "committed_offset",
    )


# `value` is JSON-equivalent to the Spark output, but the serialized text may differ.
GROUP_TAKEOVER_MESSAGES_SQL = f"""
WITH starts AS (
    SELECT partition_id, max(msg_offset) + 1 AS end_offset,
        if(max(committed_offset) BETWEEN min(msg_offset) AND end_offset,
            max(committed_offset), min(msg_offset)) AS start_offset
    FROM inbound_records
    LEFT JOIN (FROM {sql.LATEST_COMMITS} WHERE group_id = 'enricher') USING (partition_id)
    GROUP BY partition_id)
SELECT unnest(['primary', 'manual']) AS sink, partition_id, msg_offset, start_offset,
    message_id, is_even, next_message_id, written AS value, end_offset AS committed_offset
FROM {sql.enrich_preserving_fields(sql.with_parsed_payload(sql.records("inbound")))} JOIN starts USING (partition_id)
WHERE msg_offset >= start_offset
"""
