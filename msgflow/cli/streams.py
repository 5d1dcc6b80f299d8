"""CLI entry points for streaming jobs. All shut down gracefully on a stop file or a signal."""

import pkgutil
from argparse import Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from msgflow.cli.commands import (
    CHECKPOINT_OPTION,
    ENRICHED_OPTION,
    GROUP_OPTION,
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandGroup,
    CliOption,
    folder,
    option,
    output_result,
    topic,
)
from msgflow.sinks.archive import Archive
from msgflow.sinks.commits import CommitLog
from msgflow.sinks.tables import open_snapshot
from msgflow.sinks.writers import ClientOutput
from msgflow.sources.schemas import COMMIT_SCHEMA
from msgflow.sources.tables import read_parquet_with_schema
from msgflow.sources.topics import open_topic
from msgflow.streaming import (
    catch_up,
    counters,
    flow,
    groups,
    landing,
    relays,
    senders,
    watch,
)
from msgflow.streaming.control import (
    ManagedStopFile,
    Shutdown,
    StopFile,
    StopRequest,
    supervise,
)
from msgflow.streaming.runs import START_POSITIONS, StreamRun

COMMANDS = CommandGroup()

_RUN_OPTIONS = (
    CHECKPOINT_OPTION,
    option("--drain", "work off the present input, then stop", action="store_true"),
    option("--interval", "time between batches, such as '10 seconds'"),
    option("--start", "where the very first start begins", choices=START_POSITIONS),
    option(
        "--batch-limit", "most records (Kafka) or files (folders) per batch", type=int
    ),
    option(
        "--stop-file", "also stop when this file is created or touched", metavar="PATH"
    ),
)

# Maps each table kind to the factory that opens it.
_TABLE_FACTORIES = {
    "fan-out": relays.payload_table,
    "fan-in": relays.sighting_table,
    "land": landing.EvolvingTable,
    "rejects": landing.reject_table,
    "validate": relays.typed_table,
    "quarantine": relays.quarantine_table,
    "catch-up": catch_up.batch_table,
    "minute-counts": counters.minute_table,
    "closed-hours": counters.closed_hour_table,
    "alerts": counters.alert_table,
    "latest": senders.latest_table,
    "progress": senders.progress_table,
    "bursts": senders.burst_table,
    "hot-keys": senders.hot_key_table,
    "watch": watch.answer_table,
    "archive": Archive,
    "snapshot": open_snapshot,
}

QueryStarter = Callable[[SparkSession, Namespace, StreamRun], StreamingQuery]


@contextmanager
def _open_stream_run(
    spark: SparkSession, args: Namespace
) -> Iterator[tuple[StreamRun, list[StopRequest]]]:
    run = StreamRun(
        args.checkpoint, args.drain, args.interval, args.start, args.batch_limit
    )
    stop_files = [StopFile(spark, args.stop_file, run)] if args.stop_file else []
    with Shutdown().on_signals() as shutdown, ManagedStopFile(
        spark, run
    ) as managed_stop_file:
        yield run, [shutdown, managed_stop_file, *stop_files]


def _stream_command(
    name: str, *options: CliOption
) -> Callable[[QueryStarter], QueryStarter]:
    """Register the decorated query starter as a command that starts and supervises the query."""

    def register(start: QueryStarter) -> QueryStarter:
        @COMMANDS.add(name, SOURCE_OPTION, *options, *_RUN_OPTIONS)
        @wraps(start)
        def execute(spark: SparkSession, args: Namespace) -> None:
            with _open_stream_run(spark, args) as (run, stop_requests):
                supervise([start(spark, args, run)], *stop_requests)

        return start

    return register


@_stream_command(
    "enrich",
    option(
        "--output",
        "topics to write, in order",
        metavar="TOPIC",
        nargs="+",
        required=True,
    ),
    option(
        "--writer", "also write through NAME(label, partition)", metavar="MODULE:NAME"
    ),
    option(
        "--schema",
        "how fields are typed",
        choices=list(flow.SCHEMA_MODES),
        default="open",
    ),
    option(
        "--commits", "run as a reader group that keeps its commits here", metavar="PATH"
    ),
    option(
        "--take-over",
        "with --commits: begin at the group's commits here",
        metavar="PATH",
    ),
    GROUP_OPTION,
)
def enrich(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Enrich raw messages with parity and successor fields every ten seconds."""
    outputs = [open_topic(spark, address).create() for address in args.output]
    if args.writer:
        outputs.append(ClientOutput(pkgutil.resolve_name(args.writer)))
    source = open_topic(spark, args.source)
    if not args.commits:
        if args.take_over:
            raise ValueError(
                "--take-over needs --commits, a table for the job's own progress"
            )
        return flow.start_enrich(source, outputs, run, args.schema)
    commit_log = CommitLog(spark, args.commits, args.group)
    initial_commits_df = (
        read_parquet_with_schema(spark, args.take_over, COMMIT_SCHEMA)
        if args.take_over
        else None
    )
    return groups.start_group_enrich(
        source, outputs, run, commit_log, initial_commits_df, args.schema
    )


@_stream_command("append", OUTPUT_OPTION)
def append(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Parse enriched messages and append them with three derived columns."""
    return flow.start_append(
        open_topic(spark, args.source), open_topic(spark, args.output), run
    )


@_stream_command(
    "count",
    OUTPUT_OPTION,
    option("--unique", "count each id once", action="store_true"),
)
def count(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Publish running even and odd totals after every batch."""
    start = counters.start_unique_counts if args.unique else flow.start_counts
    return start(open_topic(spark, args.source), open_topic(spark, args.output), run)


@COMMANDS.add(
    "flow",
    SOURCE_OPTION,
    topic("--enriched", "topic between the jobs"),
    topic("--appended", "output of the append job"),
    topic("--snapshots", "output of the count job"),
    *_RUN_OPTIONS,
)
def whole_flow(spark: SparkSession, args: Namespace) -> None:
    """Run the enrich, append and count jobs together."""
    addresses = (args.source, args.enriched, args.appended, args.snapshots)
    with _open_stream_run(spark, args) as (run, stop_requests):
        flow.run_flow(
            *(open_topic(spark, address) for address in addresses), run, *stop_requests
        )


@_stream_command(
    "copy",
    OUTPUT_OPTION,
    option("--origin", "add source positions as headers", action="store_true"),
)
def copy(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Copy payloads to another topic, starting from the latest offsets by default."""
    source = open_topic(spark, args.source)
    output = open_topic(spark, args.output)
    return relays.start_copy(source, output, run, args.origin)


@_stream_command("fan-out", TABLE_OPTION, OUTPUT_OPTION)
def fan_out(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Write every payload to both Parquet files and a topic."""
    source = open_topic(spark, args.source)
    output = open_topic(spark, args.output)
    return relays.start_fan_out(
        source, relays.payload_table(spark, args.table), output, run
    )


@_stream_command(
    "fan-in", topic("--mirror", "second topic to read"), OUTPUT_OPTION, TABLE_OPTION
)
def fan_in(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Merge two topics into one, deduplicating by payload."""
    topics = (
        open_topic(spark, address)
        for address in (args.source, args.mirror, args.output)
    )
    return relays.start_fan_in(*topics, relays.sighting_table(spark, args.table), run)


@_stream_command(
    "land", TABLE_OPTION, folder("--quarantine", "table of records that hold no object")
)
def land(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Load a topic into a typed table, evolving the schema as new fields appear."""
    table = landing.EvolvingTable(spark, args.table)
    quarantine = landing.reject_table(spark, args.quarantine)
    return landing.start_landing(open_topic(spark, args.source), table, quarantine, run)


@_stream_command(
    "route",
    *(topic(f"--{name}", f"topic for {name} messages") for name in relays.ROUTES),
)
def route(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Route enriched messages to one of three topics by their parity flag."""
    outputs = {name: open_topic(spark, getattr(args, name)) for name in relays.ROUTES}
    return relays.start_routing(open_topic(spark, args.source), outputs, run)


@_stream_command(
    "validate", TABLE_OPTION, folder("--quarantine", "table of rejected messages")
)
def validate(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Load enriched messages that pass type validation into a table and quarantine the rest."""
    valid_table = relays.typed_table(spark, args.table)
    quarantine = relays.quarantine_table(spark, args.quarantine)
    return relays.start_validation(
        open_topic(spark, args.source), valid_table, quarantine, run
    )


@_stream_command("archive", folder("--archive", "archive to append to"))
def archive(spark: SparkSession, args: Namespace, run: StreamRun) -> StreamingQuery:
    """Archive a topic as Parquet, partitioned by day."""
    records_df = open_topic(spark, args.source).read_stream(run)
    return Archive(spark, args.archive).append_stream(records_df, run)


@_stream_command(
    "closed-hours",
    TABLE_OPTION,
    option("--wait", "for late messages", default="10 minutes"),
)
def closed_hours(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Append the final even and odd totals for each hourly window once it closes."""
    table = counters.closed_hour_table(spark, args.table)
    return counters.start_closed_hours(
        open_topic(spark, args.source), table, run, args.wait
    )


def _register_table_job(
    name: str, start: Callable[..., StreamingQuery], summary: str
) -> None:
    """Register a job that only needs a source topic and its table from ``_TABLE_FACTORIES``."""

    def start_job(
        spark: SparkSession, args: Namespace, run: StreamRun
    ) -> StreamingQuery:
        return start(
            open_topic(spark, args.source),
            _TABLE_FACTORIES[name](spark, args.table),
            run,
        )

    start_job.__doc__ = summary
    _stream_command(name, TABLE_OPTION)(start_job)


_register_table_job(
    "minute-counts",
    counters.start_minute_counts,
    "Keep even and odd totals per minute.",
)
_register_table_job(
    "alerts",
    counters.start_bad_message_alerts,
    "Flag hours with many unusable messages.",
)
_register_table_job(
    "latest", senders.start_latest_by_key, "Keep each key's last payload."
)
_register_table_job(
    "progress", senders.start_sender_progress, "Keep each sender's last and highest id."
)
_register_table_job(
    "bursts", senders.start_sender_bursts, "Group each sender's messages into bursts."
)
_register_table_job(
    "hot-keys", senders.start_hot_keys, "Report the keys that dominate a topic."
)


@_stream_command("watch", ENRICHED_OPTION, TABLE_OPTION)
def delivery_watch(
    spark: SparkSession, args: Namespace, run: StreamRun
) -> StreamingQuery:
    """Monitor which raw messages reach the enriched topic within ten minutes."""
    raw_topic = open_topic(spark, args.source)
    enriched_topic = open_topic(spark, args.enriched)
    return watch.start_delivery_monitor(
        raw_topic, enriched_topic, watch.answer_table(spark, args.table), run
    )


@COMMANDS.add(
    "catch-up",
    SOURCE_OPTION,
    TABLE_OPTION,
    CHECKPOINT_OPTION,
    option(
        "--limit",
        "most records per batch",
        type=int,
        default=catch_up.RECORDS_PER_BATCH,
    ),
)
def read_backlog(spark: SparkSession, args: Namespace) -> None:
    """Read a topic's entire backlog in batches of bounded size, then stop."""
    table = catch_up.batch_table(spark, args.table)
    catch_up.catch_up(
        open_topic(spark, args.source), table, args.checkpoint, args.limit
    )


@COMMANDS.add(
    "show",
    option("kind", "job that keeps it", choices=list(_TABLE_FACTORIES)),
    TABLE_OPTION,
    *RESULT_OPTIONS,
)
def show_table(spark: SparkSession, args: Namespace) -> None:
    """Read a job's table, even while the job is running. Use kind `snapshot` for batch jobs."""
    df = _TABLE_FACTORIES[args.kind](spark, args.table).read()
    output_result(
        senders.flag_silent_senders(df) if args.kind == "progress" else df, args
    )
