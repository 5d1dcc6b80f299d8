"""Queries that redrive quarantined records and redeliver messages missing from stored topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from msgflow.functions.text import payload_text
from msgflow.operators import repairs
from msgflow.operators.enrichment import with_enriched_fields
from msgflow.operators.parsing import with_message_id
from msgflow.plans import inputs
from msgflow.plans import sql_terms as sql
from msgflow.sources.paths import create_work_dir
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.topics import ORIGIN_SCHEMA


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine inbound records with no id and redrive those whose id is unambiguously recoverable.

    Returns the retry topic with status ``redriven`` and the remaining quarantine with ``kept``.
    """
    quarantine = repairs.Quarantine(spark, create_work_dir(spark, "quarantine"))
    retry_topic = inputs.create_output_topic(spark, "retry")
    quarantine.redrive(inputs.records(spark, data_dir, "inbound"), retry_topic)
    retry_df = retry_topic.scan(headers=repairs.RETRY_HEADERS_SCHEMA).select(
        "headers.*", "value"
    )
    remaining_df = quarantine.remaining.read().select(
        *POSITION_COLUMNS, lit(None), "value", lit(None)
    )
    redriven_df = with_message_id(retry_df).select(*retry_df.columns, "message_id")
    combined_df = inputs.union_with_labels(
        "status", redriven=redriven_df, kept=remaining_df
    )
    return combined_df.select(
        *POSITION_COLUMNS, "status", "message_id", "repairs", payload_text()
    )


def redeliver_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and redeliver upstream messages missing from the enriched topic or its mirror.

    Returns the messages delivered to each sink, with their source partition and offset.
    """
    sinks = {
        name: repairs.ResumableSink(
            inputs.records(spark, data_dir, topic),
            inputs.create_output_topic(spark, name),
        )
        for name, topic in (("primary", "enriched"), ("manual", "mirror"))
    }
    repairs.redeliver_missing(
        inputs.records(spark, data_dir, "upstream"), [*sinks.values()]
    )
    redelivered_by_sink = {
        name: sink.output.scan(headers=ORIGIN_SCHEMA) for name, sink in sinks.items()
    }
    enriched_columns = ("is_even", "next_message_id", "field_names")
    messages_df = with_enriched_fields(
        inputs.union_with_labels("sink", **redelivered_by_sink)
    )
    return messages_df.select(
        "sink", "message_id", "headers.*", *enriched_columns, payload_text()
    )


# The `value` column matches the Spark query's as parsed JSON, but not always as text.
REDELIVERED_MESSAGES_SQL = f"""
WITH latest AS (
    FROM {sql.enrich_preserving_fields(sql.with_parsed_payload(sql.rows("upstream")))} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1)
SELECT sink, message_id, partition_id, msg_offset, is_even, next_message_id, field_names,
    written AS value
FROM (
    SELECT 'primary' AS sink, * FROM latest ANTI JOIN {sql.with_parsed_payload(sql.rows("enriched"))} USING (id)
    UNION ALL SELECT 'manual', * FROM latest ANTI JOIN {sql.with_parsed_payload(sql.rows("mirror"))} USING (id))
"""
