"""Streaming jobs that forward messages: copy, fan out, fan in, route and validate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions.messages import parity_name
from msgflow.functions.text import payload_text, utf8_text
from msgflow.operators.delivery import union_topics
from msgflow.operators.parsing import with_parity_flag, with_parse_status
from msgflow.sinks.tables import AppendTable, KeyedTable
from msgflow.sources.schemas import ENRICHED_PAYLOAD_SCHEMA, POSITION_COLUMNS
from msgflow.sources.topics import ORIGIN_SCHEMA, Topic, origin_headers
from msgflow.streaming.runs import StreamRun, computed_once, aggregate_with_new_key_flag

ROUTES = ("even", "odd", "unflagged")

_DECLARED_SCHEMA = "message_id int, is_even boolean, next_message_id int"


def payload_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the Parquet output table for :func:`start_fan_out`."""
    return AppendTable(spark, path, "value string")


def typed_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of valid messages for :func:`start_validation`."""
    return AppendTable(spark, path, f"{ORIGIN_SCHEMA}, {_DECLARED_SCHEMA}")


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the quarantine table for :func:`start_validation`, with the reason and raw text."""
    return AppendTable(
        spark,
        path,
        f"{ORIGIN_SCHEMA}, status string, {_DECLARED_SCHEMA}, raw_text string",
    )


def start_copy(
    source: Topic, output: Topic, run: StreamRun, with_origin: bool = False
) -> StreamingQuery:
    """Copy payloads byte for byte, dropping keys and timestamps.

    The first run starts from the latest offsets unless ``run.start`` is set.
    """
    run = run.with_defaults(start="latest")
    columns = ["value", origin_headers()] if with_origin else ["value"]
    return output.publish_stream(source.read_stream(run).select(*columns), run)


def start_fan_out(
    source: Topic, table: AppendTable, output: Topic, run: StreamRun
) -> StreamingQuery:
    """Write every payload to both a Parquet table and a topic, reading each batch once."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed_once(batch_df):
            table.append(batch_df.select(payload_text()), label)
            output.publish(batch_df, label)

    return run.each_batch(source.read_stream(run).select("value"), process_batch)


def sighting_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table in which :func:`start_fan_in` tracks each payload's source topics."""
    return KeyedTable(spark, path, "value string, seen_in string", ["value"])


def start_fan_in(
    primary: Topic,
    manual: Topic,
    output: Topic,
    provenance_table: KeyedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Merge two topics into one, deduplicating on the exact payload text.

    A payload is published when it first appears in either topic and stays in state indefinitely.
    There is no watermark, so an idle topic cannot stall the other. Null payloads are ignored.
    """
    combined_df = union_topics(
        primary.read_stream(run), manual.read_stream(run), "is_primary"
    )
    seen_in = when(F.min("is_primary"), "primary").when(F.max("is_primary"), "both")
    payloads_df = combined_df.select("is_primary", payload_text()).dropna()

    def process_batch(updates_df: DataFrame, label: str) -> bool:
        with computed_once(updates_df):
            output.publish(updates_df.where("is_new"), label)
            return provenance_table.upsert(updates_df, label)

    merged_df = aggregate_with_new_key_flag(
        payloads_df, ["value"], seen_in.otherwise("manual").alias("seen_in")
    )
    return run.write_batches(merged_df, process_batch, mode="update")


def start_routing(
    source: Topic, outputs: Mapping[str, Topic], run: StreamRun
) -> StreamingQuery:
    """Route payloads unchanged by parity flag. Requires one output for each of ``ROUTES``."""
    if set(outputs) != set(ROUTES):
        raise ValueError(f"outputs must be given for exactly {', '.join(ROUTES)}")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed_once(batch_df):
            for route, output in outputs.items():
                output.publish(batch_df.where(col("route") == route), label)

    flagged_df = with_parity_flag(source.read_stream(run))
    routed_df = flagged_df.select(parity_name(col("flag")).alias("route"), "value")
    return run.each_batch(routed_df, process_batch)


def start_validation(
    source: Topic, valid_table: AppendTable, quarantine: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Load enriched messages that match the declared schema, and quarantine the rest."""
    is_valid = col("status") == "ok"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed_once(batch_df):
            valid_table.append(batch_df.where(is_valid), label)
            quarantine.append(batch_df.where(~is_valid), label)

    raw_text = when(~is_valid, utf8_text("value")).alias("raw_text")
    parsed_df = with_parse_status(source.read_stream(run), ENRICHED_PAYLOAD_SCHEMA)
    results_df = parsed_df.select(
        *POSITION_COLUMNS, "status", *ENRICHED_PAYLOAD_SCHEMA.names, raw_text
    )
    return run.each_batch(results_df, process_batch)
