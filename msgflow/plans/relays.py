"""Queries that read stored topics and relay their messages to downstream sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from msgflow.functions.clock import HOUR
from msgflow.functions.text import payload_text
from msgflow.operators import maintenance, offsets
from msgflow.operators.parsing import with_message_id
from msgflow.operators.records import count_records
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.topics import FolderTopic
from msgflow.streaming import catch_up, landing, relays

REWIND_MICROS = 72 * HOUR
CATCH_UP_BATCHES = 8


def bounded_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbound topic from earliest to latest offset, decoding payloads as text."""
    source = FolderTopic(spark, inputs.topic_path(data_dir, "inbound"))
    return source.read().select(*POSITION_COLUMNS, payload_text())


BOUNDED_TOPIC_READ_SQL = f"""
SELECT partition_id, msg_offset, text AS value FROM {sql.rows("inbound")}
"""


def stream_rate_limited_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inbound backlog in up to eight rate-limited batches, tagging records by batch."""
    source = FolderTopic(spark, inputs.topic_path(data_dir, "inbound"))
    backlog = count_records(source.read(), []).first().records or 0
    batch_size = max(catch_up.RECORDS_PER_BATCH, -(-backlog // CATCH_UP_BATCHES))
    with inputs.playback(spark, "catch-up") as playback:
        output = catch_up.batch_table(spark, playback.path("batches"))
        catch_up.catch_up(source, output, playback.scratch, batch_size)
    return output.read()


STREAM_RATE_LIMITED_READ_SQL = f"""
SELECT partition_id, msg_offset, text AS value,
    (row_number() OVER (ORDER BY partition_id, msg_offset) - 1)
        // greatest(100, (count(*) OVER () + 7) // 8) AS batch_no
FROM {sql.records("inbound")}
"""


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind the inbound topic by 72 hours of event time and republish from those offsets."""
    records = inputs.records(spark, data_dir, "inbound")
    output = inputs.create_output_topic(spark, "replayed")
    maintenance.replay(
        records, offsets.get_time_range(records)[1] - REWIND_MICROS, output
    )
    return output.scan(headers=maintenance.REPLAY_HEADERS_SCHEMA).select(
        "headers.*", payload_text()
    )


REPLAY_FROM_TIME_SQL = f"""
WITH records AS {sql.records("inbound")},
starts AS (
    SELECT partition_id, min(msg_offset) AS start_offset FROM records
    WHERE msg_ts >= (SELECT max(msg_ts) FROM records) - INTERVAL 72 HOUR GROUP BY ALL)
SELECT partition_id, msg_offset, start_offset, msg_ts, text AS value
FROM records JOIN starts USING (partition_id) WHERE msg_offset >= start_offset
"""


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the enriched stream to Parquet files and a topic, and return both outputs."""
    with inputs.playback(spark, "fan-out") as playback:
        source = playback.source(data_dir, "enriched")
        topic = playback.output("topic")
        parquet_table = relays.payload_table(spark, playback.path("files"))
        relays.start_fan_out(
            source, parquet_table, topic, playback.run
        ).awaitTermination()
    return inputs.union_with_labels(
        "sink", files=parquet_table.read(), topic=topic.scan().select(payload_text())
    )


STREAM_FAN_OUT_SQL = f"""
SELECT unnest(['files', 'topic']) AS sink, text AS value FROM {sql.rows("enriched")}
"""


def stream_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the enriched topic and its mirror into one topic, deduplicated by payload.

    Returns the merged topic, with the sources each payload was seen in by the end of the run.
    """
    with inputs.playback(spark, "fan-in") as playback:
        primary = playback.source(data_dir, "enriched")
        manual = playback.source(data_dir, "mirror")
        output = playback.output("merged")
        provenance = relays.sighting_table(spark, playback.path("seen"))
        relays.start_fan_in(
            primary, manual, output, provenance, playback.run
        ).awaitTermination()
    published_df = with_message_id(output.scan()).select(payload_text(), "message_id")
    return published_df.join(provenance.read(), "value", "left")


STREAM_FAN_IN_SQL = f"""
SELECT text AS value, any_value(id) AS message_id,
    if(min(sink) = max(sink), min(sink), 'both') AS seen_in
FROM (SELECT text, id, 'primary' AS sink FROM {sql.with_parsed_payload(sql.rows("enriched"))}
    UNION ALL SELECT text, id, 'manual' FROM {sql.with_parsed_payload(sql.rows("mirror"))})
WHERE text IS NOT NULL GROUP BY text
"""


def stream_evolving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbound stream with schema evolution and return the table's column profile.

    The table gets one column per field name and type. The job restarts for each arrival period,
    so fields that appear later are added to an existing table.
    """
    with inputs.playback(spark, "landing") as playback:
        feed = playback.feed_by_arrival(inputs.records(spark, data_dir, "inbound"))
        table = landing.EvolvingTable(spark, playback.path("table"))
        quarantine = landing.reject_table(spark, playback.path("quarantine"))
        for delivery in feed.waiting():
            feed.release(delivery)
            landing.start_landing(
                feed.topic, table, quarantine, playback.run
            ).awaitTermination()
    return table.profile()


STREAM_EVOLVING_TABLE_SQL = f"""
WITH objects AS (FROM {sql.with_parsed_payload(sql.rows("inbound"))} WHERE doc IS NOT NULL),
members AS (
    SELECT unnest([{{'field_name': names[i], 'json': vals[i]}} FOR i IN range(1, len(names) + 1)
        IF NOT list_contains(names[i + 1:], names[i])], recursive := true) FROM objects),
typed AS (
    SELECT *, regexp_replace({sql.kind("json")}, 'struct|array', 'json') AS kind
    FROM members WHERE json <> 'null')
SELECT field_name, kind, count(*) AS filled_rows,
    (SELECT count(*) FROM objects) - count(*) AS null_rows,
    sum(CASE kind WHEN 'bigint' THEN json::BIGINT WHEN 'boolean' THEN (json = 'true')::INT
        WHEN 'string' THEN length(json::JSON ->> '$') END)::DECIMAL(38, 0) AS total,
    max(CASE kind WHEN 'double' THEN json::DOUBLE END) AS max_number
FROM typed GROUP BY field_name, kind
"""


def stream_route_by_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the enriched stream to even, odd and unflagged topics by parity flag."""
    with inputs.playback(spark, "route") as playback:
        source = playback.source(data_dir, "enriched")
        outputs = {route: playback.output(route) for route in relays.ROUTES}
        relays.start_routing(source, outputs, playback.run).awaitTermination()
    routed_df = inputs.union_with_labels(
        "route", **{route: topic.scan() for route, topic in outputs.items()}
    )
    return routed_df.select("route", payload_text())


STREAM_ROUTE_BY_PARITY_SQL = f"""
SELECT CASE flag WHEN true THEN 'even' WHEN false THEN 'odd' ELSE 'unflagged' END AS route,
    text AS value
FROM {sql.with_parsed_payload(sql.rows("enriched"))}
"""


def stream_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the enriched stream and return the union of valid and quarantined records."""
    with inputs.playback(spark, "validate") as playback:
        source = playback.source(data_dir, "enriched")
        typed_table = relays.typed_table(spark, playback.path("typed"))
        quarantine = relays.quarantine_table(spark, playback.path("quarantine"))
        relays.start_validation(
            source, typed_table, quarantine, playback.run
        ).awaitTermination()
    valid_df = typed_table.read().withColumn("status", lit("ok"))
    return quarantine.read().unionByName(valid_df, allowMissingColumns=True)


STREAM_PARSE_QUARANTINE_SQL = f"""
SELECT partition_id, msg_offset,
    CASE WHEN text IS NULL OR blank THEN 'empty' WHEN doc IS NULL THEN 'malformed'
        WHEN message_id IS NULL AND {sql.field("message_id")} IS NOT NULL
            OR is_even IS NULL AND {sql.field("is_even")} IS NOT NULL
            OR next_message_id IS NULL AND {sql.field("next_message_id")} IS NOT NULL
            THEN 'wrong_type'
        WHEN message_id IS NULL OR is_even IS NULL OR next_message_id IS NULL THEN 'incomplete'
        ELSE 'ok' END AS status,
    message_id, is_even, next_message_id, CASE WHEN status <> 'ok' THEN text END AS raw_text
FROM (SELECT *, {sql.DECLARED_COLUMNS} FROM {sql.with_parsed_payload(sql.rows("enriched"))})
"""
