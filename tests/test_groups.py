"""Test starting offsets and offset commits when the enrich job runs as a consumer group."""

from contextlib import suppress
from dataclasses import replace
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from msgflow.operators import consumers, offsets
from msgflow.sinks.commits import CommitLog
from msgflow.sources.schemas import COMMIT_SCHEMA
from msgflow.sources.tables import from_rows
from msgflow.sources.topics import ORIGIN_SCHEMA
from msgflow.streaming import groups
from msgflow.streaming.groups import start_group_enrich
from tests.compare import to_sorted_rows
from tests.samples import (
    timestamp_at,
    append_to_topic,
    read_message_ids,
    make_numbered_records,
    make_record,
)

BROKEN_OUTPUT = SimpleNamespace(publish=lambda *_: 1 / 0)


@pytest.fixture
def commits(spark, tmp_path):
    return CommitLog(spark, str(tmp_path / "commits"), "enricher")


@pytest.fixture
def drain(run, commits):
    """Run the job from a new checkpoint on each call and return all offsets committed so far."""
    attempts = count()

    def run_job(source, *outputs, inherited_commits=None):
        run_config = replace(run, checkpoint=f"{run.checkpoint}-{next(attempts)}")
        with suppress(StreamingQueryException):
            start_group_enrich(
                source, outputs, run_config, commits, inherited_commits
            ).awaitTermination()
        commit_rows = commits.read().orderBy("commit_ts", "partition_id").collect()
        return [commit.committed_offset for commit in commit_rows]

    return run_job


def test_batch_is_committed_only_after_publishing_to_all_outputs(new_topic, drain):
    source, first_output, second_output = map(new_topic, ("raw", "first", "second"))
    assert drain(
        append_to_topic(source, make_numbered_records([4, 5])),
        first_output,
        second_output,
    ) == [6]
    assert drain(
        append_to_topic(source, make_numbered_records([8])), first_output, BROKEN_OUTPUT
    ) == [6]
    assert drain(
        append_to_topic(source, make_numbered_records([9])), first_output, second_output
    ) == [6, 9, 10]
    assert (
        read_message_ids(first_output)
        == read_message_ids(second_output)
        == [4, 5, 8, 9]
    )


def test_out_of_order_files_reach_zero_lag_without_committing_unread_offsets(
    new_topic, drain, commits
):
    source = new_topic("raw")
    output = new_topic("enriched")
    published_ids = []
    for ids in ([5, 1], [0, 3, 5], [8, 2], [7]):
        append_to_topic(source, make_numbered_records(ids))
    spy_output = SimpleNamespace(
        publish=lambda *_: published_ids.append(read_message_ids(output))
    )
    assert drain(source, output, spy_output) == [6, 9]
    assert published_ids == [[0, 1, 2, 3, 5], [0, 1, 2, 3, 5, 7, 8]]
    assert consumers.lag(commits.read(), source.read()).first().records_behind == 0


def test_takeover_publishes_exactly_the_backlog(spark, new_topic, drain):
    rows = [
        make_record(n, {"message_id": 10 * p + n}, partition=p)
        for p in range(4)
        for n in (1, 2, 3)
    ]
    source = append_to_topic(new_topic("raw"), rows)
    output = new_topic("enriched")
    # Per partition: a rewound commit, one at the end offset, one past it, one from another group.
    commit_rows = [
        ("enricher", 0, 4, timestamp_at(0)),
        ("enricher", 0, 3, timestamp_at(1)),
        ("enricher", 1, 4, timestamp_at(0)),
    ]
    commit_rows += [
        ("enricher", 2, 5, timestamp_at(0)),
        ("Enricher", 3, 3, timestamp_at(0)),
    ]
    inherited_df = from_rows(
        spark, [(*commit, None) for commit in commit_rows], COMMIT_SCHEMA
    )
    for _ in range(2):
        assert drain(source, output, inherited_commits=inherited_df) == [4, 4, 4]
        assert read_message_ids(output) == [3, 21, 22, 23, 31, 32, 33]
    assert len(output.folder.segments()) == 1


def test_first_run_without_batch_limit_does_not_rescan_source(
    new_topic, run, commits, monkeypatch
):
    source = new_topic("raw")
    output = new_topic("enriched")
    files_read = []
    # Synthetic records with duplicates, a null payload, a malformed payload and a null offset.
    append_to_topic(
        source,
        [
            *make_numbered_records([5, 1, 5]),
            make_record(2),
            make_record(None, {"message_id": 9}),
        ],
    )
    append_to_topic(
        source, [*make_numbered_records([0, 1]), make_record(3, '{"message_id":')]
    )
    original_within_offsets = groups.within_offsets

    def spy_within_offsets(df, ranges):
        files_read.append(df.inputFiles())
        return original_within_offsets(df, ranges)

    monkeypatch.setattr(groups, "within_offsets", spy_within_offsets)
    start_group_enrich(
        source, [output], replace(run, batch_limit=None), commits
    ).awaitTermination()
    published_offsets = to_sorted_rows(
        output.scan(headers=ORIGIN_SCHEMA).select("headers.msg_offset")
    )
    assert published_offsets == [(0,), (1,), (2,), (3,), (5,)]
    assert commits.positions() == {0: 6}
    assert files_read == [[]]


def test_replayed_batch_includes_late_records_with_lower_offsets(
    new_topic, run, commits, monkeypatch
):
    source = append_to_topic(new_topic("raw"), make_numbered_records([1, 5]))
    output = new_topic("enriched")
    run = replace(run, batch_limit=None)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(commits, "announce", lambda _: 1 / 0)
        start_group_enrich(source, [output], run, commits).awaitTermination()
    start_group_enrich(
        append_to_topic(source, make_numbered_records([3])), [output], run, commits
    ).awaitTermination()
    assert read_message_ids(output) == [1, 3, 5]


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows output by its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_restart_scans_offset_bounds_only_for_uncommitted_partitions(
    spark, new_topic, drain, monkeypatch
):
    def make_messages(partitions, offset):
        return [
            make_record(offset, {"message_id": 10 * p + offset}, partition=p)
            for p in partitions
        ]

    source = new_topic("raw")
    output = new_topic("enriched")
    scanned_row_counts = []
    inherited_df = from_rows(
        spark,
        [("enricher", p, 2, timestamp_at(0), None) for p in (6, 13)],
        COMMIT_SCHEMA,
    )
    original_takeover_offsets = groups.takeover_offsets

    def spy_takeover_offsets(records_df, *args):
        scanned_row_counts.append(count_scanned_rows(records_df))
        return original_takeover_offsets(records_df, *args)

    monkeypatch.setattr(groups, "takeover_offsets", spy_takeover_offsets)
    append_to_topic(
        append_to_topic(source, make_messages(range(6), 1)),
        make_messages(range(7, 13), 1),
    )
    drain(source, output, inherited_commits=inherited_df)
    first_run_ids = read_message_ids(output)
    drain(
        append_to_topic(source, make_messages([6, 13], 1) + make_messages([6, 13], 2)),
        output,
        inherited_commits=inherited_df,
    )
    assert read_message_ids(output) == sorted([*first_run_ids, 62, 132])
    assert scanned_row_counts == [12, 4]


def test_seekable_topic_starts_at_earliest_offset_when_commit_is_out_of_range(
    new_topic, drain, commits
):
    source = append_to_topic(new_topic("raw"), make_numbered_records([7, 8]))
    requested_offsets = []
    original_read_stream = source.read_stream

    def spy_read_stream(run):
        requested_offsets.append(run.offsets)
        return original_read_stream(run)

    source.seeks, source.read_stream = True, spy_read_stream
    commits.commit([offsets.OffsetRange(0, 0, 3)])
    assert drain(source, new_topic("enriched")) == [3, 9]
    assert requested_offsets == [{0: 7}]


@pytest.mark.parametrize("known", [[], [4], [0, 1, 2], [-1, 2, 3, 7], range(0, 30, 2)])
def test_unread_filter_keeps_partitions_without_committed_offset(spark, known):
    df = spark.range(-3, 33).selectExpr("id AS partition_id", "0L AS msg_offset")
    unread_df = df.where(offsets.unread_pushdown_filter(dict.fromkeys(known, 1)))
    assert to_sorted_rows(unread_df) == [
        (p, 0) for p in range(-3, 33) if p not in known
    ]
