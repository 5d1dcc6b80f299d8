"""Approximate queries over the stored topics, each with reference SQL for the exact values."""

from pyspark.sql import DataFrame, SparkSession

from msgflow.operators import sketches
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sources.paths import create_work_dir


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct ids in the inbound and enriched topics from sketches."""
    records = inputs.read_topics(spark, data_dir, "inbound", "enriched")
    return sketches.estimate_distinct_ids(
        records, create_work_dir(spark, "id-sketches")
    )


DISTINCT_IDS_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, period, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
    FROM (SELECT id, unnest([msg_ts::DATE::VARCHAR, 'all']) AS period
        FROM {sql.with_parsed_payload(sql.rows(topic))} WHERE id IS NOT NULL)
    GROUP BY period""" for topic in ("inbound", "enriched"))


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payload size percentiles per topic, for tuning batch and message size limits."""
    return sketches.size_percentiles(
        inputs.read_topics(spark, data_dir, *inputs.TOPICS)
    )


PAYLOAD_SIZES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, list_sort(list(octet_length(value))) AS sizes
    FROM {topic}_records WHERE value IS NOT NULL HAVING count(*) > 0"""
    for topic in inputs.TOPICS
)


def approx_undelivered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered upstream ids using a bitmap of the ids in the enriched topic."""
    raw_df, enriched_df = (
        inputs.records(spark, data_dir, topic) for topic in ("upstream", "enriched")
    )
    return sketches.find_undelivered_ids(
        raw_df, enriched_df, create_work_dir(spark, "delivered-ids")
    )


UNDELIVERED_IDS_SQL = f"""
SELECT id AS message_id, min(msg_ts) AS first_sent_ts FROM {sql.with_parsed_payload(sql.rows("upstream"))}
ANTI JOIN {sql.with_parsed_payload(sql.rows("enriched"))} USING (id) WHERE id IS NOT NULL GROUP BY id
"""


def sampled_parity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate even and odd row counts in the enriched topic from a materialized 10% sample."""
    enriched_df = inputs.records(spark, data_dir, "enriched")
    return sketches.estimate_parity(enriched_df, create_work_dir(spark, "sample"))


ROWS_PER_PARITY_SQL = f"""
SELECT {sql.PARITY_COUNTERS}, count(*) FILTER (flag IS NULL) AS unflagged
FROM {sql.with_parsed_payload(sql.rows("enriched"))}
"""
