"""Message pipeline over stored topics: generate, enrich, append and count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from msgflow.functions import json_values
from msgflow.functions.clock import DAY, bucket_number
from msgflow.functions.text import payload_text
from msgflow.operators import consumers, enrichment, parsing
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sinks.commits import CommitLog
from msgflow.sinks.tables import stored
from msgflow.sinks.writers import FolderClientOutput
from msgflow.sources import generator
from msgflow.sources.paths import create_work_dir
from msgflow.streaming import flow
from msgflow.streaming.groups import start_group_enrich


def generate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one numbered message per inbound record to a new topic and return the messages."""
    output = inputs.create_output_topic(spark, "generated")
    generator.generate(
        output, inputs.records(spark, data_dir, "inbound").count(), pause_seconds=0
    )
    chunk_no = generator.chunk_index(col("message_id")).alias("chunk_no")
    return parsing.with_message_id(output.scan()).select(
        "message_id", chunk_no, payload_text()
    )


GENERATE_MESSAGES_SQL = """
SELECT n AS message_id, (n - 1) // 100 AS chunk_no, '{"message_id": ' || n || '}' AS value
FROM (SELECT row_number() OVER () AS n FROM inbound_records)
"""


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the inbound stream into two topics, using per-partition writers for the second.

    Returns the messages from both topics with their parsed fields.
    """
    with inputs.playback(spark, "enrich") as replay:
        source = replay.source(data_dir, "inbound")
        primary = replay.output("primary")
        manual = replay.output("manual")
        outputs = [primary, FolderClientOutput(manual)]
        flow.start_enrich(source, outputs, replay.run).awaitTermination()
    output_df = inputs.union_with_labels(
        "sink", primary=primary.scan(), manual=manual.scan()
    )
    parsed_df = enrichment.with_enriched_fields(output_df)
    return parsed_df.select(
        "sink", *enrichment.ENRICHED_FIELDS, "field_names", payload_text()
    )


# `value` is JSON-equivalent to the Spark output, but the serialized text may differ.
STREAM_ENRICH_SQL = f"""
SELECT unnest(['primary', 'manual']) AS sink, message_id, is_even, next_message_id, field_names,
    written AS value
FROM {sql.enrich_preserving_fields(sql.with_parsed_payload(sql.rows("inbound")))}
"""


def stream_enrich_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the inbound stream using per-batch schema inference.

    The output depends on batch boundaries, so each batch covers one UTC day of event time.
    Returns the published messages with the JSON type that each id was widened to.
    """
    with inputs.playback(spark, "enrich-inferred") as replay:
        feed = replay.feed(
            inputs.records(spark, data_dir, "inbound"), bucket_number("msg_ts", DAY)
        )
        output = replay.output("enriched")
        feed.play_to(
            flow.start_enrich(
                feed.topic, [output], replay.live_run, schema_mode="inferred"
            )
        )
    fields = {name: name for name in enrichment.ENRICHED_FIELDS}
    return parsing.with_fields(output.scan(), fields).select(
        json_values.kind(col("message_id")).alias("id_kind"),
        json_values.as_text(col("message_id")).alias("message_id"),
        json_values.as_boolean(col("is_even")).alias("is_even"),
        json_values.as_text(col("next_message_id")).alias("next_message_id"),
        payload_text(),
    )


def stream_enrich_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the inbound stream as a consumer group, committing after each batch is published.

    Returns the group's final lag report, which shows zero lag on every partition.
    """
    with inputs.playback(spark, "enrich-commits") as replay:
        source = replay.source(data_dir, "inbound")
        outputs = [replay.output("enriched")]
        commit_log = CommitLog(spark, replay.path("commits"), "enricher")
        query = start_group_enrich(
            source, outputs, replay.run, commit_log, schema_mode="declared"
        )
        query.awaitTermination()
    return consumers.lag(commit_log.read(), inputs.records(spark, data_dir, "inbound"))


STREAM_ENRICH_COMMITS_SQL = """
SELECT 'enricher' AS group_id, partition_id, max(msg_offset) + 1 AS committed_offset,
    committed_offset AS end_offset, 0::BIGINT AS offset_lag, 0::BIGINT AS records_behind,
    NULL::TIMESTAMP AS oldest_pending_ts
FROM inbound_records GROUP BY partition_id
"""


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the full inbound history in one batch, into a table that is overwritten on rerun."""
    enriched_df = enrichment.enrich_history(inputs.records(spark, data_dir, "inbound"))
    return stored(enriched_df, create_work_dir(spark, "backfill"))


ENRICH_BACKFILL_SQL = f"""
SELECT partition_id, msg_offset, {sql.ENRICHED_COLUMNS}, {sql.ENRICHED_JSON} AS value
FROM {sql.with_parsed_payload(sql.records("inbound"))}
"""


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the append job over the enriched topic and return the messages it published."""
    with inputs.playback(spark, "append") as replay:
        source = replay.source(data_dir, "enriched")
        output = replay.output("appended")
        flow.start_append(source, output, replay.run).awaitTermination()
    return flow.parse_appended_messages(output.scan())


def append_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the append job's output for the enriched topic's full history in one batch.

    The result is materialized as a table so that every reader sees the same random buckets.
    """
    derived_df = enrichment.derive_columns(inputs.records(spark, data_dir, "enriched"))
    return stored(derived_df, create_work_dir(spark, "append-backfill"))


_DERIVED_COLUMNS = """CASE WHEN message_id % 10 >= 0 THEN factorial(abs(message_id % 10))::BIGINT END
    AS mod_ten_fact,
    CASE is_even WHEN true THEN 'TrUe' WHEN false THEN 'FaLsE' END AS ind_even_up_low"""

# The append job's deterministic columns.
APPEND_FIXED_COLUMNS_SQL = f"""
SELECT {sql.DECLARED_COLUMNS}, {_DERIVED_COLUMNS} FROM {sql.with_parsed_payload(sql.rows("enriched"))}
"""


def stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count job over the enriched topic and return its latest snapshot."""
    with inputs.playback(spark, "counts") as replay:
        source = replay.source(data_dir, "enriched")
        output = replay.output("snapshots")
        flow.start_counts(source, output, replay.run).awaitTermination()
    return flow.get_latest_snapshot(output.scan())


def parity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute even and odd totals in one batch, for validating the streaming job's counters."""
    return enrichment.parity_totals(inputs.records(spark, data_dir, "enriched"))


_SNAPSHOT_JSON = """'{"even_counter":' || even_counter || ',"odd_counter":' || odd_counter || '}'
    AS value"""

PARITY_TOTALS_SQL = f"""
SELECT {sql.PARITY_COUNTERS}, {_SNAPSHOT_JSON} FROM {sql.with_parsed_payload(sql.rows("enriched"))} HAVING count(*) > 0
"""


def parity_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the time series of running totals from the enriched topic's history."""
    return enrichment.parity_history(inputs.records(spark, data_dir, "enriched"))


PARITY_COUNT_HISTORY_SQL = f"""
SELECT {sql.time_bucket("msg_ts", "10 seconds")} AS batch_start,
    count(*) FILTER (flag) AS even_added, count(*) FILTER (NOT flag) AS odd_added,
    (sum(even_added) OVER (ORDER BY batch_start))::BIGINT AS even_counter,
    (sum(odd_added) OVER (ORDER BY batch_start))::BIGINT AS odd_counter
FROM {sql.with_parsed_payload(sql.rows("enriched"))} GROUP BY 1
"""


def message_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and count the inbound topic in one pass to get the pipeline's expected totals."""
    return enrichment.compute_expected_totals(
        inputs.records(spark, data_dir, "inbound")
    )


MESSAGE_FLOW_TOTALS_SQL = f"""
SELECT {sql.PARITY_COUNTERS}, {_SNAPSHOT_JSON}
FROM (SELECT coalesce(id % 2 = 0, false) AS flag FROM {sql.with_parsed_payload(sql.rows("inbound"))})
HAVING count(*) > 0
"""


def message_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbound topic through the enrich, append and count jobs.

    Returns the append job's output with the count job's final total for each row's parity.
    """
    with inputs.playback(spark, "flow") as replay:
        source = replay.source(data_dir, "inbound")
        append_topic = replay.output("appended")
        snapshot_topic = replay.output("snapshots")
        flow.run_flow(
            source, replay.output("enriched"), append_topic, snapshot_topic, replay.run
        )
    totals = flow.get_latest_snapshot(snapshot_topic.scan()).first()
    even_count, odd_count = (
        (totals.even_counter, totals.odd_counter) if totals else (0, 0)
    )
    parity_total = when(col("is_even"), even_count).otherwise(odd_count).cast("long")
    messages_df = flow.parse_appended_messages(append_topic.scan())
    return messages_df.drop("value").withColumn("parity_total", parity_total)


# The end-to-end pipeline's deterministic columns.
FLOW_FIXED_COLUMNS_SQL = f"""
SELECT *, {_DERIVED_COLUMNS}, count(*) OVER (PARTITION BY is_even) AS parity_total
FROM (SELECT try_cast(id AS INTEGER) AS message_id, coalesce(id % 2 = 0, false) AS is_even,
        try_cast(id::HUGEINT + 1 AS INTEGER) AS next_message_id
    FROM {sql.with_parsed_payload(sql.rows("inbound"))})
"""
