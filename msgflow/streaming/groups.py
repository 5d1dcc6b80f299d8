"""Run the enrich job as a consumer group, with committed offsets as the source of truth."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from msgflow.operators.consumers import get_latest_commits
from msgflow.operators.offsets import (
    OffsetRange,
    exclude_partitions_filter,
    get_partition_bounds,
    collect_partition_rows,
    unread_pushdown_filter,
    within_offsets,
)
from msgflow.operators.records import deduplicate_records
from msgflow.sinks.commits import CommitLog
from msgflow.sinks.writers import Output
from msgflow.sources.schemas import POSITION_COLUMNS
from msgflow.sources.topics import Topic, origin_headers
from msgflow.streaming.flow import ENRICH_INTERVAL, SCHEMA_MODES
from msgflow.streaming.runs import StreamRun, computed_once

_MIN_OFFSET = -(2**63)


def takeover_offsets(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Return each partition's bounds, with the group's latest committed offset as ``start_offset``.

    Falls back to the partition's earliest offset if the commit is missing or out of range.
    """
    latest_commits_df = get_latest_commits(commits.where(col("group_id") == group))
    committed = col("committed_offset")
    begin = col("begin_offset")
    start = when(committed.between(begin, col("end_offset")), committed).otherwise(
        begin
    )
    bounds_df = get_partition_bounds(records)
    joined_df = bounds_df.join(latest_commits_df, "partition_id", "left")
    return joined_df.select(*bounds_df.columns, start.alias("start_offset"))


def start_group_enrich(
    source: Topic,
    outputs: Sequence[Output],
    run: StreamRun,
    commits: CommitLog,
    inherited: DataFrame | None = None,
    schema_mode: str = "open",
) -> StreamingQuery:
    """Enrich each record once from the group's offsets, committing after all outputs are written.

    Each partition starts from the job's own last commit, falling back to the group's commit in
    ``inherited`` (the commit table of the consumer being replaced), then to the earliest offset.
    A batch covers every record from there to the highest offset that the stream has delivered, so
    commits never move backwards or skip unread records, regardless of file listing order.
    Records that arrive below a committed offset are treated as duplicates.

    The checkpoint only avoids re-reading: resetting it causes no data loss, and no duplicates in
    outputs that are idempotent by batch label. Messages carry origin headers unless the schema is
    inferred.
    """

    def process_ranges(df: DataFrame, ranges: Sequence[OffsetRange]) -> None:
        records = deduplicate_records(within_offsets(df, ranges), "value")
        enriched_df = SCHEMA_MODES[schema_mode](
            records.select("value", origin_headers())
        )
        with computed_once(enriched_df):
            for output in outputs:
                output.publish(enriched_df, commits.label())
        commits.commit(ranges)

    if uncommitted_ranges := commits.unfinished():
        process_ranges(source.read(), uncommitted_ranges)
    prior_commits_df = commits.read() if inherited is None else inherited
    committed_offsets = commits.positions()
    source_df = source.read()
    if not source.seeks:
        # For partitions that this job has already committed, bounds are only needed for seeking.
        source_df = source_df.where(exclude_partitions_filter(committed_offsets))
    start_rows = collect_partition_rows(
        takeover_offsets(source_df, prior_commits_df, commits.group)
    )
    positions = {
        partition: start for partition, *_, start in start_rows
    } | committed_offsets
    # Batches may be incomplete: a limit defers input, and an existing checkpoint may replay or skip it.
    is_batch_complete = not run.batch_limit and run.is_first_start(source.spark)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with computed_once(batch_df):
            bounds = collect_partition_rows(get_partition_bounds(batch_df))
            ranges = [
                OffsetRange(p, positions.get(p, _MIN_OFFSET), end)
                for p, _, end in bounds
            ]
            if pending_ranges := [r for r in ranges if r.start_offset < r.end_offset]:
                commits.announce(pending_ranges)
                process_ranges(
                    source.rows_behind(batch_df, is_batch_complete), pending_ranges
                )
                positions.update((r.partition_id, r.end_offset) for r in pending_ranges)

    seek_offsets = {
        partition: max(positions[partition], begin)
        for partition, begin, *_ in start_rows
    }
    run = replace(run, start="earliest", offsets=positions | seek_offsets)
    run = run.with_defaults(interval=ENRICH_INTERVAL)
    stream_df = source.read_stream(run).where(unread_pushdown_filter(positions))
    return run.each_batch(stream_df.select(*POSITION_COLUMNS, "value"), process_batch)
