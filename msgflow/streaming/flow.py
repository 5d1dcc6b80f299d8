"""The three jobs of the message pipeline, run individually or chained through topics.

::

    raw topic --enrich--> enriched topic --append--> typed messages with derived columns
                                         --count---> running even and odd totals
"""

from collections.abc import Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, from_json, inline
from pyspark.sql.streaming import StreamingQuery

from msgflow.functions.text import payload_text
from msgflow.operators import enrichment
from msgflow.sinks.writers import Output
from msgflow.sources.topics import Topic
from msgflow.streaming.control import StopRequest, supervise
from msgflow.streaming.runs import StreamRun, computed_once

ENRICH_INTERVAL = "10 seconds"

# How the enrich job handles payload fields; see each function's docstring for details.
SCHEMA_MODES = {
    "open": enrichment.enrich_open,
    "declared": enrichment.enrich_declared,
    "inferred": enrichment.enrich_inferred,
}


def start_enrich(
    source: Topic, outputs: Sequence[Output], run: StreamRun, schema_mode: str = "open"
) -> StreamingQuery:
    """Add the parity flag and next id to every message and publish each batch to all outputs.

    Each batch is computed once and committed to the checkpoint only after the last output is
    written. After a crash, the batch is replayed to all outputs with the same label.
    """
    enrich = SCHEMA_MODES[schema_mode]
    infer_schema = schema_mode == "inferred"
    run = run.with_defaults(interval=ENRICH_INTERVAL)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if batch_df.isEmpty():
            return
        enriched_df = enrich(batch_df) if infer_schema else batch_df
        with computed_once(enriched_df) if len(outputs) > 1 else nullcontext():
            for output in outputs:
                output.publish(enriched_df, label)

    stream_df = source.read_stream(run).select("value")
    return run.each_batch(
        stream_df if infer_schema else enrich(stream_df), process_batch
    )


def start_append(source: Topic, output: Topic, run: StreamRun) -> StreamingQuery:
    """Parse enriched messages with the declared schema, derive three columns and append as JSON."""
    derived_df = enrichment.derive_columns(source.read_stream(run))
    return output.publish_stream(derived_df.select("value"), run)


def start_counts(source: Topic, output: Topic, run: StreamRun) -> StreamingQuery:
    """Keep running even and odd totals and publish them as one JSON snapshot after every batch."""
    totals_df = enrichment.parity_totals(source.read_stream(run))
    return output.publish_stream(totals_df.select("value"), run, mode="complete")


def parse_appended_messages(records: DataFrame) -> DataFrame:
    """Parse the append job's output into typed columns, keeping the raw JSON in ``value``."""
    fields = from_json("value", enrichment.APPENDED_PAYLOAD_SCHEMA)
    return records.select(payload_text()).select(inline(array(fields)), "value")


def get_latest_snapshot(records: DataFrame) -> DataFrame:
    """Return the latest totals from a count job's output, or no rows before its first batch.

    Totals never decrease, so the largest are the latest, regardless of timestamp or partition.
    """
    counters = from_json("value", "even_counter bigint, odd_counter bigint")
    snapshots_df = records.select(payload_text()).select(
        inline(array(counters)), "value"
    )
    return snapshots_df.orderBy(desc("even_counter"), desc("odd_counter")).limit(1)


def run_flow(
    source: Topic,
    enriched_topic: Topic,
    append_topic: Topic,
    snapshot_topic: Topic,
    run: StreamRun,
    *stop_requests: StopRequest,
) -> None:
    """Run the three jobs concurrently, each with its own checkpoint under ``run.checkpoint``.

    In drain mode, the enriched topic's consumers are stopped once the enrich job has finished
    and they have caught up. If any job fails, the others are stopped and its exception is raised.
    """
    enriched_topic.create()
    with ExitStack() as stack:

        def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
            stack.callback(query.stop)
            return query

        enrich_run = replace(run, checkpoint=f"{run.checkpoint}/enrich")
        producer = stop_on_exit(start_enrich(source, [enriched_topic], enrich_run))
        append_run, count_run = (
            StreamRun(f"{run.checkpoint}/{job}", batch_limit=run.batch_limit)
            for job in ("append", "count")
        )
        consumers = [
            stop_on_exit(start_append(enriched_topic, append_topic, append_run)),
            stop_on_exit(start_counts(enriched_topic, snapshot_topic, count_run)),
        ]

        def drain_if_finished() -> bool:
            if producer.isActive:
                return False
            producer.awaitTermination()
            for consumer in consumers:
                consumer.processAllAvailable()
            return True

        supervise([producer, *consumers], *stop_requests, drain_if_finished)
