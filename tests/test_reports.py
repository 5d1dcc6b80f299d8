"""Tests for reports and maintenance jobs on small topics, with hand-computed expected rows."""

from datetime import date

import pytest

from msgflow.functions.clock import DAY
from msgflow.operators import consumers, delivery, maintenance, offsets
from msgflow.sources import schemas
from msgflow.sources.tables import from_rows
from tests.compare import to_sorted_rows
from tests.samples import timestamp_at, make_records_df, make_record

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NEXT_DAY = 86_400


def naive_timestamp_at(seconds):
    return timestamp_at(seconds).replace(tzinfo=None)


@pytest.fixture(scope="module")
def records(spark):
    """Records at offsets 10, 11 and 14 on Monday and 15 and 100 on Tuesday; 11 is delivered twice."""
    offset_times = [
        (10, 0),
        (11, 10),
        (11, 10),
        (14, 20),
        (15, NEXT_DAY),
        (100, NEXT_DAY + 10),
    ]
    return make_records_df(
        spark,
        [make_record(offset, seconds=seconds) for offset, seconds in offset_times],
    )


@pytest.fixture(scope="module")
def commits(spark):
    """Commits for a consumer group that reaches offset 15, rewinds to 11, and is at 12 on Tuesday."""
    offset_times = [(15, 30), (11, 40), (12, NEXT_DAY + 20)]
    return from_rows(
        spark,
        [
            ("g", 0, offset, timestamp_at(seconds), None)
            for offset, seconds in offset_times
        ],
        schemas.COMMIT_SCHEMA,
    )


def test_lag(commits, records):
    assert to_sorted_rows(consumers.lag(commits, records)) == [
        ("g", 0, 12, 101, 89, 3, naive_timestamp_at(20))
    ]


def test_lag_history(commits, records):
    expected = [("g", MONDAY, 1, 2, 2), ("g", TUESDAY, 1, 3, 3)]
    assert to_sorted_rows(consumers.lag_history(commits, records)) == expected


def test_rewinds(commits, records):
    assert to_sorted_rows(consumers.rewinds(commits, records)) == [
        ("g", 0, naive_timestamp_at(40), 15, 11, 2)
    ]


def test_commit_delay(commits, records):
    assert to_sorted_rows(consumers.commit_delay(commits, records)) == [
        ("g", 0, 3, 2, 20.0, 30.0)
    ]


def test_start_positions(spark, commits, records):
    reset_policies = [("early", "earliest"), ("g", "latest"), ("unset", None)]
    groups_df = from_rows(spark, reset_policies, schemas.CONSUMER_GROUP_SCHEMA)
    assert to_sorted_rows(consumers.start_positions(groups_df, commits, records)) == [
        ("early", 0, "no_commit", 10, 5),
        ("g", 0, "committed", 12, 3),
        ("unset", 0, "no_commit", 101, 0),
    ]


def test_retention_keeps_expired_records_until_consumed(commits, records, new_topic):
    report_df = maintenance.apply_retention(
        records, commits, "g", new_topic("trimmed"), DAY // 2
    )
    assert to_sorted_rows(report_df) == [(0, 2, 3, 1, 14)]


def test_merge_replaces_only_older_versions(spark):
    stored_rows = [
        (1, "old", timestamp_at(4)),
        (2, "tie", timestamp_at(5)),
        (3, "undated", None),
        (4, "alone", timestamp_at(0)),
    ]
    incoming_df = make_records_df(
        spark, [make_record(n, {"message_id": n}, seconds=5) for n in (1, 2, 3, 5)]
    )
    merged_df = maintenance.merge_messages(
        from_rows(spark, stored_rows, schemas.STORED_MESSAGE_SCHEMA), incoming_df
    )
    assert to_sorted_rows(merged_df) == [
        (1, '{"message_id": 1}', naive_timestamp_at(5), "updated"),
        (2, "tie", naive_timestamp_at(5), "kept"),
        (3, '{"message_id": 3}', naive_timestamp_at(5), "updated"),
        (4, "alone", naive_timestamp_at(0), "kept"),
        (5, '{"message_id": 5}', naive_timestamp_at(5), "inserted"),
    ]


def test_classifies_duplicates_by_cause(spark):
    first_record = make_record(0, {"message_id": 1})
    later_payloads = [{"message_id": 1}, {"message_id": 1, "revised": True}, "?", "?"]
    rows = [
        first_record,
        first_record,
        *(
            make_record(n, payload, seconds=NEXT_DAY)
            for n, payload in enumerate(later_payloads, 1)
        ),
    ]
    assert to_sorted_rows(delivery.duplicate_causes(make_records_df(spark, rows))) == [
        (MONDAY, "first", 1),
        (MONDAY, "redelivered", 1),
        (TUESDAY, "id_reused", 1),
        (TUESDAY, "no_id", 2),
        (TUESDAY, "resent", 1),
    ]


def test_latency_is_measured_from_first_send_to_first_delivery(spark):
    def make_topic_df(*messages):
        return make_records_df(
            spark, [make_record(0, {"message_id": n}, seconds=s) for n, s in messages]
        )

    sent_df = make_topic_df((1, 0), (1, 50), (2, 0), (3, 0), (4, 0))
    delivered_df = make_topic_df((1, 1), (1, 99), (2, 2), (3, 7), (9, 0))
    expected = [(naive_timestamp_at(0), 4, 3, 2_000_000, 7_000_000, 7_000_000)]
    assert to_sorted_rows(delivery.latency_by_hour(sent_df, delivered_df)) == expected


@pytest.mark.parametrize("partitions", [3, 70])
def test_offset_ranges_are_exact_for_any_number_of_partitions(spark, partitions):
    df = make_records_df(
        spark,
        [make_record(n, partition=p) for p in range(2 * partitions) for n in range(5)],
    )
    ranges = [offsets.OffsetRange(2 * p, p % 4, p % 4 + 1) for p in range(partitions)]
    actual_df = offsets.within_offsets(df, ranges).select(*schemas.POSITION_COLUMNS)
    assert to_sorted_rows(actual_df) == [offset_range[:2] for offset_range in ranges]
