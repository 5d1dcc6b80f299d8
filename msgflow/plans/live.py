"""Stateful streaming jobs over stored topics. Each returns its final result table."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.streaming import counters, senders, watch
from msgflow.streaming.flow import get_latest_snapshot


def stream_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals over the enriched topic, deduplicated by id and parity flag."""
    with inputs.playback(spark, "unique-counts") as replay:
        source = replay.source(data_dir, "enriched")
        output = replay.output("snapshots")
        counters.start_unique_counts(source, output, replay.run).awaitTermination()
    return get_latest_snapshot(output.scan()).drop("value")


STREAM_UNIQUE_COUNTS_SQL = f"""
SELECT count(DISTINCT id) FILTER (flag) AS even_counter,
    count(DISTINCT id) FILTER (NOT flag) AS odd_counter
FROM {sql.with_parsed_payload(sql.rows("enriched"))} HAVING count(*) > 0
"""


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count even and odd enriched messages per minute, updating windows as late data arrives."""
    with inputs.playback(spark, "minute-counts") as replay:
        source = replay.source(data_dir, "enriched")
        table = counters.minute_table(spark, replay.path("minutes"))
        counters.start_minute_counts(source, table, replay.run).awaitTermination()
    return table.read()


STREAM_WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('minute', msg_ts) AS window_start, {sql.PARITY_COUNTERS},
    count(*) FILTER (flag IS NULL) AS unflagged
FROM {sql.with_parsed_payload(sql.rows("enriched"))} GROUP BY 1
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit finalized hourly totals for the enriched topic, using a ten-minute watermark.

    The watermark depends on input order, so the topic is replayed by arrival time.
    """
    with inputs.playback(spark, "closed-hours") as replay:
        feed = replay.feed_by_arrival(inputs.records(spark, data_dir, "enriched"))
        table = counters.closed_hour_table(spark, replay.path("hours"))
        feed.play_to(counters.start_closed_hours(feed.topic, table, replay.live_run))
    return table.read()


# Lower and upper bounds on each hourly window's counts, and whether it is due to be emitted.
CLOSED_WINDOW_BOUNDS_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS window_start,
    [count(*) FILTER (timely), count(*) FILTER (timely AND flag),
        count(*) FILTER (timely AND NOT flag)] AS at_least,
    [count(*), count(*) FILTER (flag), count(*) FILTER (NOT flag)] AS at_most,
    window_start + INTERVAL 70 MINUTE < max(max(msg_ts)) OVER () AS due
FROM (SELECT *, max(msg_ts) OVER (PARTITION BY partition_id ORDER BY msg_offset)
    <= msg_ts + INTERVAL 10 MINUTE AS timely FROM {sql.with_parsed_payload(sql.rows("enriched"))})
GROUP BY 1
"""


def stream_bad_message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the invalid inbound message rate per one-hour sliding window and alert when high."""
    with inputs.playback(spark, "alerts") as replay:
        source = replay.source(data_dir, "inbound")
        table = counters.alert_table(spark, replay.path("windows"))
        counters.start_bad_message_alerts(source, table, replay.run).awaitTermination()
    return table.read()


STREAM_BAD_MESSAGE_ALERTS_SQL = f"""
SELECT {sql.time_bucket("msg_ts", "15 minutes")} - to_minutes(back) AS window_start,
    count(*) AS row_count, count(*) FILTER (id IS NULL) AS bad_rows,
    row_count >= 20 AND 10 * bad_rows > row_count AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.with_parsed_payload(sql.rows("inbound"))}) GROUP BY 1
"""


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the inbound topic to the latest payload per key, applying tombstones."""
    with inputs.playback(spark, "latest") as replay:
        source = replay.source(data_dir, "inbound")
        table = senders.latest_table(spark, replay.path("latest"))
        senders.start_latest_by_key(source, table, replay.run).awaitTermination()
    return table.read()


STREAM_LATEST_BY_KEY_SQL = f"""
SELECT partition_id, key_text, msg_offset, msg_ts, text AS value FROM {sql.rows("inbound")}
WHERE key_text IS NOT NULL QUALIFY text IS NOT NULL
    AND row_number() OVER (PARTITION BY partition_id, key_text ORDER BY msg_offset DESC) = 1
"""


def stream_sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize inbound messages by sender, splitting on gaps longer than ten minutes."""
    with inputs.playback(spark, "bursts") as replay:
        source = replay.source(data_dir, "inbound")
        table = senders.burst_table(spark, replay.path("bursts"))
        senders.start_sender_bursts(source, table, replay.run).awaitTermination()
    return table.read()


STREAM_SENDER_BURSTS_SQL = f"""
SELECT key_text, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS row_count,
    sum(value_bytes)::BIGINT AS value_bytes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY key_text ORDER BY msg_ts) AS burst
FROM (SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY key_text ORDER BY msg_ts)
    + INTERVAL 10 MINUTE AS opens FROM {sql.rows("inbound")} WHERE key_text IS NOT NULL))
GROUP BY key_text, burst
"""


def stream_sender_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each inbound sender's latest and highest id, flagging those inactive for over a day."""
    with inputs.playback(spark, "progress") as replay:
        source = replay.source(data_dir, "inbound")
        table = senders.progress_table(spark, replay.path("senders"))
        senders.start_sender_progress(source, table, replay.run).awaitTermination()
    return senders.flag_silent_senders(table.read())


STREAM_SENDER_PROGRESS_SQL = f"""
SELECT key_text, count(*) AS row_count, max(msg_ts) AS last_ts, max(id) AS highest_id,
    last(id ORDER BY msg_ts, partition_id, msg_offset) FILTER (id IS NOT NULL) AS last_id,
    last_ts < max(max(msg_ts)) OVER () - INTERVAL 24 HOUR AS silent
FROM {sql.with_parsed_payload(sql.rows("inbound"))} GROUP BY key_text QUALIFY key_text IS NOT NULL
"""


def stream_approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which senders have at least 0.5% of keyed inbound rows, using a bounded sketch."""
    with inputs.playback(spark, "hot-keys") as replay:
        source = replay.source(data_dir, "inbound")
        table = senders.hot_key_table(spark, replay.path("snapshots"))
        senders.start_hot_keys(source, table, replay.run).awaitTermination()
    return table.read()


# Exact per-key counts to compare with the hot key estimates.
ROWS_PER_KEY_SQL = f"""
SELECT key_text, count(*) AS row_count FROM {sql.rows("inbound")}
WHERE key_text IS NOT NULL GROUP BY 1
"""


def stream_delivery_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upstream record's matching enriched records within the following ten minutes."""
    with inputs.playback(spark, "delivery-watch") as replay:
        raw = replay.source(data_dir, "upstream")
        enriched = replay.source(data_dir, "enriched")
        table = watch.answer_table(spark, replay.path("answers"))
        watch.start_delivery_monitor(
            raw, enriched, table, replay.run
        ).awaitTermination()
    return table.read()


STREAM_DELIVERY_WATCH_SQL = f"""
SELECT sent.partition_id, sent.msg_offset, sent.id AS message_id, count(answer.id) AS deliveries,
    min(answer.msg_ts) AS first_delivery_ts
FROM {sql.with_parsed_payload(sql.records("upstream"))} sent
LEFT JOIN {sql.with_parsed_payload(sql.records("enriched"))} answer ON answer.id = sent.id
    AND answer.msg_ts BETWEEN sent.msg_ts AND sent.msg_ts + INTERVAL 10 MINUTE
WHERE sent.id IS NOT NULL GROUP BY 1, 2, 3
"""
