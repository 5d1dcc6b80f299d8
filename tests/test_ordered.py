"""Test operators that split large groups against unpartitioned Python reference results."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, unix_seconds
from pyspark.sql.types import LongType

from msgflow.functions.clock import SECOND
from msgflow.operators import delivery, joins, offsets, ordered
from msgflow.operators.records import count_records
from msgflow.sources.schemas import build_schema
from msgflow.sources.tables import from_rows
from tests.compare import to_sorted_rows
from tests.samples import EXTREME_IDS, START, make_records_df, make_record


def table(spark, rows, *column_names):
    return from_rows(
        spark, rows, build_schema(**dict.fromkeys(column_names, LongType()))
    )


@pytest.fixture(scope="module")
def points():
    """Return (key, position, amount) rows with a skewed key, a null key, ties and null amounts."""
    rng = random.Random(5)
    keys = [1, 1, 1, 2, None]
    amounts = [None, -3, 1, 2, 40]
    return [
        (rng.choice(keys), rng.randrange(-90, 90), rng.choice(amounts))
        for _ in range(400)
    ]


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("block_bits", [0, 3, 40])
def test_running_aggregates_are_independent_of_block_size(
    spark, points, block_bits, exclusive
):
    result_df = ordered.with_running_aggregates(
        table(spark, points, "key", "at", "amount"),
        {"total": ordered.total("amount"), "least": ordered.min_aggregate("amount")},
        keys=["key"],
        order=col("at"),
        block_bits=block_bits,
        exclusive=exclusive,
    )
    expected = Counter()
    for key, position, amount in points:
        frame = [
            n
            for k, p, n in points
            if k == key and p <= position - exclusive and n is not None
        ]
        expected[
            key,
            position,
            amount,
            sum(frame) if frame else None,
            min(frame, default=None),
        ] += 1
    assert Counter(to_sorted_rows(result_df)) == expected


def test_finds_gaps_within_and_across_blocks(spark):
    numbers = [*EXTREME_IDS, *EXTREME_IDS, *range(10, 30, 3)]
    expected = [(a + 1, b - 1) for a, b in pairwise(sorted(numbers)) if b - a > 1]
    assert (
        to_sorted_rows(ordered.find_gaps(table(spark, zip(numbers), "n"), "n"))
        == expected
    )


def test_rolling_sums_span_block_boundaries(spark):
    amounts = {
        position: position % 7
        for position in random.Random(2).sample(range(-200, 200), 150)
    }
    df = table(spark, amounts.items(), "at", "amount")
    for position, _, rolling_sum in to_sorted_rows(
        ordered.with_rolling_sums(df, "at", 10, {"load": "amount"})
    ):
        assert rolling_sum == sum(
            amounts.get(p, 0) for p in range(position - 9, position + 1)
        )


def test_row_index_is_contiguous_with_tied_timestamps(spark, tmp_path):
    rows = [(n % 3, 0 if n % 5 else -n, n) for n in range(3000)]
    indexed_df = ordered.with_row_index(
        table(spark, rows, "key", "time", "serial"),
        "place",
        keys=["key"],
        order=["time", "serial"],
        scratch=str(tmp_path / "sorted"),
    )
    assert [row[-1] for row in to_sorted_rows(indexed_df)] == [*range(1000)] * 3


def test_explode_ranges_fully_expands_large_range(spark):
    ranges_df = table(spark, [(1, -5, 200_000), (2, 7, 7)], "span", "first", "last")
    grouped = ordered.explode_ranges(ranges_df, "n").groupBy("span")
    stats_df = grouped.agg(F.min("n"), F.max("n"), count("*"), count_distinct("n"))
    assert to_sorted_rows(stats_df) == [
        (1, -5, 200_000, 200_006, 200_006),
        (2, 7, 7, 1, 1),
    ]


def test_count_records_deduplicates_redelivered_records(spark):
    msg_offsets = [0, 1, 63, 64, 127, -1, -64, 2**62]
    rows = [make_record(n, partition=p) for n in msg_offsets for p in (0, 1)] + [
        make_record(63)
    ] * 500
    counts_df = count_records(
        make_records_df(spark, rows),
        ["topic"],
        last=ordered.max_aggregate("msg_offset"),
    )
    assert to_sorted_rows(counts_df) == [("test", 16, 2**62)]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_broadcast_and_salted_lookups_match_plain_join(
    spark, points, how, broadcast_rows
):
    df = table(spark, points, "key", "at", "amount")
    lookup_df = table(spark, [(1, 10), (1, 11), (3, 30)], "key", "found")
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, broadcast_rows)
    assert to_sorted_rows(joined_df) == to_sorted_rows(df.join(lookup_df, "key", how))


def test_start_offset_filter_is_pushed_down_and_exact_for_many_partitions(
    spark, tmp_path
):
    path = str(tmp_path / "records")
    make_records_df(
        spark, [make_record(n, partition=p) for p in range(101) for n in range(9)]
    ).write.parquet(path)
    start_offsets_df = table(
        spark, [(p, 1 + p % 9) for p in range(100)], "partition_id", "start_offset"
    )
    result_df = offsets.filter_from_offsets(spark.read.parquet(path), start_offsets_df)
    expected = [(p, n) for p in range(100) for n in range(1 + p % 9, 9)]
    assert to_sorted_rows(result_df.select("partition_id", "msg_offset")) == expected
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert "GreaterThanOrEqual(msg_offset,1)" in plan


@pytest.mark.parametrize(
    "frequent_rows", [1, 50, 10**6], ids=["in blocks", "mixed", "per id"]
)
def test_match_deliveries_is_equivalent_to_range_join(spark, frequent_rows):
    rng = random.Random(6)
    sent, delivered = (
        [
            (n, rng.choice([0, 0, rng.randrange(40)]), rng.randrange(60))
            for n in range(200)
        ]
        for _ in range(2)
    )
    raw_df, enriched_df = (
        make_records_df(
            spark,
            [
                make_record(n, {"message_id": i}, seconds=s)
                for n, i, s in rows + rows[:20]
            ],
        )
        for rows in (sent, delivered)
    )
    events_df = delivery.build_delivery_events(raw_df, enriched_df)
    result_df = delivery.match_deliveries(events_df, 5 * SECOND, frequent_rows)
    first_delivery = unix_seconds("first_delivery_ts") - int(START.timestamp())

    expected = []
    for offset, message_id, sent_at in sent:
        delivery_times = [
            s
            for _, i, s in delivered
            if i == message_id and sent_at <= s <= sent_at + 5
        ]
        expected.append(
            (offset, len(delivery_times), min(delivery_times, default=None))
        )
    assert (
        to_sorted_rows(result_df.select("msg_offset", "deliveries", first_delivery))
        == expected
    )
