"""Delivery audits for message loss, duplicates and latency between the stored topics."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import chains, delivery
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upstream and enriched topics, returning missing, duplicated and orphaned ids."""
    return delivery.reconcile(
        inputs.records(spark, data_dir, "upstream"),
        inputs.records(spark, data_dir, "enriched"),
    )


DELIVERY_RECONCILIATION_SQL = f"""
SELECT id AS message_id, coalesce(a, 0) AS sent, coalesce(b, 0) AS delivered,
    CASE WHEN b IS NULL THEN 'missing' WHEN a IS NULL THEN 'orphan' WHEN b < a THEN 'short'
        ELSE 'surplus' END AS status
FROM (SELECT id, count(*) AS a FROM {sql.with_parsed_payload(sql.records("upstream"))} GROUP BY id)
FULL JOIN (SELECT id, count(*) AS b FROM {sql.with_parsed_payload(sql.records("enriched"))} GROUP BY id)
USING (id) WHERE id IS NOT NULL AND a IS DISTINCT FROM b
"""


def dual_sink_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads whose counts differ between the enriched topic and its mirror."""
    return delivery.compare_outputs(
        inputs.records(spark, data_dir, "enriched"),
        inputs.records(spark, data_dir, "mirror"),
    )


DUAL_SINK_AUDIT_SQL = f"""
SELECT text AS value, coalesce(a, 0) AS primary_copies, coalesce(b, 0) AS mirror_copies
FROM (SELECT text, count(*) AS a FROM {sql.records("enriched")} GROUP BY text)
FULL JOIN (SELECT text, count(*) AS b FROM {sql.records("mirror")} GROUP BY text) USING (text)
WHERE text IS NOT NULL AND a IS DISTINCT FROM b
"""


def enrich_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency from the upstream to the enriched topic, grouped by send hour."""
    return delivery.latency_by_hour(
        inputs.records(spark, data_dir, "upstream"),
        inputs.records(spark, data_dir, "enriched"),
    )


ENRICH_LATENCY_SQL = f"""
WITH ids AS (
    SELECT date_trunc('hour', sent) AS hour_start, epoch_us(arrived) - epoch_us(sent) AS latency
    FROM (SELECT id, min(msg_ts) AS sent FROM {sql.with_parsed_payload(sql.rows("upstream"))} GROUP BY id)
    LEFT JOIN (SELECT id, min(msg_ts) AS arrived
        FROM {sql.with_parsed_payload(sql.rows("enriched"))} GROUP BY id)
    USING (id) WHERE id IS NOT NULL)
SELECT hour_start, messages, n AS delivered, rising[(n + 1) // 2] AS p50_us,
    rising[(95 * n + 99) // 100] AS p95_us, rising[n] AS max_us
FROM (SELECT hour_start, count(*) AS messages, count(latency) AS n,
    list(latency ORDER BY latency NULLS LAST) AS rising FROM ids GROUP BY hour_start)
"""


def message_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message id ranges with no parseable record in the inbound topic."""
    return delivery.id_gaps(inputs.records(spark, data_dir, "inbound"))


MESSAGE_ID_GAPS_SQL = f"""
SELECT previous + 1 AS gap_start, id - 1 AS gap_end,
    (id::HUGEINT - previous - 1)::DECIMAL(20, 0) AS missing
FROM (SELECT id, lag(id) OVER (ORDER BY id) AS previous FROM {sql.with_parsed_payload(sql.rows("inbound"))})
WHERE id::HUGEINT - previous > 1
"""


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inbound rows per day that are new, redelivered, resent or reuse an id."""
    return delivery.duplicate_causes(inputs.records(spark, data_dir, "inbound"))


DUPLICATE_CAUSES_SQL = f"""
SELECT msg_day, cause, count(*) AS row_count FROM (
    SELECT msg_ts::DATE AS msg_day, CASE
        WHEN row_number() OVER (PARTITION BY partition_id, msg_offset) > 1 THEN 'redelivered'
        WHEN id IS NULL THEN 'no_id'
        WHEN rank() OVER (PARTITION BY id ORDER BY msg_ts, partition_id, msg_offset) = 1
            THEN 'first'
        WHEN rank() OVER (PARTITION BY value ORDER BY msg_ts, partition_id, msg_offset) > 1
            THEN 'resent'
        ELSE 'id_reused' END AS cause
    FROM {sql.with_parsed_payload(sql.rows("inbound"))})
GROUP BY ALL
"""


def successor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terminal id and hop count of each enriched id's successor chain, flagging cycles."""
    return chains.chain_ends(inputs.records(spark, data_dir, "enriched"))


SUCCESSOR_CHAINS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT id, {sql.integer(sql.field("next_message_id"))} AS target
    FROM {sql.with_parsed_payload(sql.rows("enriched"))} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts, partition_id, msg_offset) = 1),
ending AS (
    SELECT id, id AS end_id, 0::BIGINT AS hops FROM links
    WHERE target IS NULL OR target NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, end_id, hops + 1 FROM ending JOIN links ON links.target = ending.id)
SELECT id AS message_id, end_id, hops, end_id IS NULL AS loops
FROM links LEFT JOIN ending USING (id)
"""
