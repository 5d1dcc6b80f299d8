"""CLI entry points for batch jobs."""

import logging
from argparse import Namespace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from msgflow.cli.commands import (
    COMMITS_OPTION,
    GROUP_OPTION,
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandGroup,
    folder,
    option,
    output_result,
)
from msgflow.functions.clock import DAY
from msgflow.functions.text import payload_text
from msgflow.operators import enrichment, maintenance, repairs
from msgflow.operators.incremental import BacklogEnricher, DailyCounts
from msgflow.plans.catalog import QUERIES
from msgflow.sinks.archive import TARGET_FILE_BYTES, Archive
from msgflow.sinks.json_lines import export_json_lines, load_json_lines
from msgflow.sinks.tables import SnapshotTable, stored
from msgflow.sources import generator, schemas
from msgflow.sources.tables import read_parquet_with_schema
from msgflow.sources.topics import FolderTopic, open_topic

log = logging.getLogger(__name__)

COMMANDS = CommandGroup()


def epoch_micros(text: str) -> int:
    """Convert an ISO 8601 timestamp to epoch microseconds, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    since_epoch = timestamp.replace(
        tzinfo=timestamp.tzinfo or UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(microseconds=1)


@COMMANDS.add(
    "generate",
    OUTPUT_OPTION,
    option("--count", "messages to send", type=int, default=generator.MESSAGE_COUNT),
    option(
        "--chunk-size", "messages per chunk", type=int, default=generator.CHUNK_SIZE
    ),
    option(
        "--pause", "seconds between chunks", type=float, default=generator.PAUSE_SECONDS
    ),
)
def generate(spark: SparkSession, args: Namespace) -> None:
    """Publish consecutively numbered messages to a topic."""
    output = open_topic(spark, args.output).create()
    generator.generate(output, args.count, args.chunk_size, args.pause)


@COMMANDS.add("read", SOURCE_OPTION, *RESULT_OPTIONS)
def read(spark: SparkSession, args: Namespace) -> None:
    """Read an entire topic as text without committing offsets."""
    output_result(
        open_topic(spark, args.source)
        .read()
        .select(*schemas.POSITION_COLUMNS, payload_text()),
        args,
    )


@COMMANDS.add("backfill", SOURCE_OPTION, TABLE_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich a topic's full history and write it to a table, overwriting any previous run."""
    stored(enrichment.enrich_history(open_topic(spark, args.source).read()), args.table)


@COMMANDS.add(
    "resume",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    COMMITS_OPTION,
    GROUP_OPTION,
    folder("--state", "the job's own commits"),
)
def resume(spark: SparkSession, args: Namespace) -> None:
    """Enrich a consumer group's backlog, then commit the new offsets."""
    records_df = open_topic(spark, args.source).read()
    output = open_topic(spark, args.output).create()
    commits_df = read_parquet_with_schema(spark, args.commits, schemas.COMMIT_SCHEMA)
    if not BacklogEnricher(spark, args.state, args.group).run(
        records_df, commits_df, output
    ):
        log.info("there was no backlog")


@COMMANDS.add(
    "replay",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    option("--since", "ISO 8601 time", type=epoch_micros, required=True),
)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a topic from a given timestamp."""
    output = open_topic(spark, args.output)
    maintenance.replay(open_topic(spark, args.source).read(), args.since, output)


@COMMANDS.add(
    "merge",
    SOURCE_OPTION,
    TABLE_OPTION,
    folder("--quarantine", "table of records without id"),
    option(
        "--base", "Parquet table to start from instead of the kept one", metavar="PATH"
    ),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic into a table with one row per message id."""
    target_table = SnapshotTable(spark, args.table, maintenance.MERGED_MESSAGE_SCHEMA)
    base_df = (
        read_parquet_with_schema(spark, args.base, schemas.STORED_MESSAGE_SCHEMA)
        if args.base
        else target_table.read()
    )
    quarantine = SnapshotTable(spark, args.quarantine, schemas.RECORD_SCHEMA)
    maintenance.merge_into_store(
        open_topic(spark, args.source).read(), base_df, target_table, quarantine
    )


@COMMANDS.add(
    "redrive",
    SOURCE_OPTION,
    OUTPUT_OPTION,
    folder("--quarantine", "keeps the records without id"),
)
def redrive(spark: SparkSession, args: Namespace) -> None:
    """Quarantine records without an id and republish those that can be repaired."""
    records_df = open_topic(spark, args.source).read()
    retry_topic = open_topic(spark, args.output).create()
    repairs.Quarantine(spark, args.quarantine).redrive(records_df, retry_topic)


@COMMANDS.add(
    "redeliver",
    SOURCE_OPTION,
    option(
        "--sink",
        "an enriched topic, and the topic that gets what it lacks; can be repeated",
        nargs=2,
        action="append",
        metavar="TOPIC",
        required=True,
    ),
)
def redeliver(spark: SparkSession, args: Namespace) -> None:
    """Enrich and redeliver raw messages that are missing from a sink."""
    sinks = [
        repairs.ResumableSink(
            open_topic(spark, enriched_address).read(),
            open_topic(spark, output_address).create(),
        )
        for enriched_address, output_address in args.sink
    ]
    repairs.redeliver_missing(open_topic(spark, args.source).read(), sinks)


@COMMANDS.add("dedupe", SOURCE_OPTION, TABLE_OPTION)
def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a topic into a table, keeping the first record for each message id."""
    stored(
        maintenance.deduplicate_by_id(open_topic(spark, args.source).read()), args.table
    )


@COMMANDS.add("daily-counts", SOURCE_OPTION, TABLE_OPTION, *RESULT_OPTIONS)
def daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table of daily even and odd totals from new offsets."""
    totals = DailyCounts(spark, args.table)
    totals.load(open_topic(spark, args.source).read())
    output_result(totals.read(), args)


@COMMANDS.add(
    "trim",
    SOURCE_OPTION,
    folder("--output", "new folder topic for the trimmed copy"),
    COMMITS_OPTION,
    GROUP_OPTION,
    option("--days", "days to keep", type=int, default=maintenance.RETENTION // DAY),
    *RESULT_OPTIONS,
)
def trim(spark: SparkSession, args: Namespace) -> None:
    """Copy a topic, dropping expired records that a consumer group has already read."""
    records_df = open_topic(spark, args.source).read()
    output = FolderTopic(spark, args.output)
    commits_df = read_parquet_with_schema(spark, args.commits, schemas.COMMIT_SCHEMA)
    output_result(
        maintenance.apply_retention(
            records_df, commits_df, args.group, output, args.days * DAY
        ),
        args,
    )


@COMMANDS.add(
    "rekey",
    SOURCE_OPTION,
    folder("--output", "new folder topic keyed by id"),
    folder("--quarantine", "new folder topic for records without id"),
    option(
        "--partitions",
        "of the new topic",
        type=int,
        default=maintenance.REKEYED_PARTITIONS,
    ),
)
def rekey(spark: SparkSession, args: Namespace) -> None:
    """Republish a topic keyed by message id, with each partition sorted by timestamp."""
    output = FolderTopic(spark, args.output)
    quarantine = FolderTopic(spark, args.quarantine)
    records_df = open_topic(spark, args.source).read()
    maintenance.rekey_by_id(records_df, output, quarantine, args.partitions)


@COMMANDS.add(
    "compact",
    folder("--archive", "archive to compact"),
    option(
        "--target-mb",
        "size of the new files",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
    ),
    option(
        "--days", "only these days", type=date.fromisoformat, nargs="+", metavar="DATE"
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an archive's small files and deduplicate redelivered rows."""
    compacted_days = Archive(spark, args.archive).compact(
        args.target_mb << 20, args.days
    )
    log.info("compacted %d days", len(compacted_days))


@COMMANDS.add("export", SOURCE_OPTION, folder("--lines", "new folder for the files"))
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a topic as JSON Lines files."""
    row_count = export_json_lines(open_topic(spark, args.source).read(), args.lines)
    log.info("exported %d rows", row_count)


@COMMANDS.add("load", folder("--lines", "folder written by export"), *RESULT_OPTIONS)
def load(spark: SparkSession, args: Namespace) -> None:
    """Validate and load exported JSON Lines files."""
    output_result(load_json_lines(spark, args.lines), args)


@COMMANDS.add(
    "query",
    option(
        "name",
        "one of the names that `queries` lists",
        choices=list(QUERIES),
        metavar="NAME",
    ),
    folder("--data", "folder of stored tables"),
    *RESULT_OPTIONS,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined report or scenario against a folder of stored tables."""
    output_result(QUERIES[args.name](spark, args.data), args)


@COMMANDS.add("queries")
def list_queries(spark: SparkSession, args: Namespace) -> None:
    """List the predefined reports and scenarios."""
    for name, query_fn in QUERIES.items():
        print(f"{name:30} {query_fn.__doc__.splitlines()[0]}")
