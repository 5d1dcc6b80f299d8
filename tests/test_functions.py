"""Test column expressions on boundary values."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BinaryType, LongType, StringType, TimestampType

from msgflow.functions import clock, messages, text
from msgflow.sources.schemas import build_schema
from msgflow.sources.tables import from_rows
from tests.samples import MAX_LONG, MIN_LONG, PHRASES


def evaluate(spark, expression, values, data_type=None):
    """Evaluate ``expression`` over a column ``x`` of ``values`` and return the results."""
    df = from_rows(
        spark, [[value] for value in values], build_schema(x=data_type or LongType())
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            messages.parity,
            {0: True, 3: False, -4: True, -3: False, MIN_LONG: True, None: False},
        ),
        (messages.successor, {-1: 0, 2**53: 2**53 + 1, MAX_LONG: None, None: None}),
        (messages.digit_factorial, {0: 1, 19: 362880, -20: 1, -13: None, None: None}),
        (
            messages.raw_message,
            {1: '{"message_id": 1}', 10**12: '{"message_id": 1000000000000}'},
        ),
    ],
)
def test_message_id_expressions(spark, rule, cases):
    assert evaluate(spark, rule(col("x")), cases) == list(cases.values())


def test_json_message_omits_null_fields(spark):
    assert evaluate(spark, messages.json_message("x"), [1, None]) == ['{"x":1}', "{}"]


def test_random_buckets_are_uniform(spark):
    buckets = (
        spark.range(200_000)
        .select(messages.random_bucket(seed=7))
        .toArrow()[0]
        .to_pylist()
    )
    counts = Counter(buckets)
    assert set(counts) == set(range(100))
    # 160 is the approximate chi-square critical value for 99 degrees of freedom at p = 0.0001.
    assert sum((count - 2000) ** 2 / 2000 for count in counts.values()) < 160


def test_alternate_case_via_column_api_and_sql(spark):
    def alternate_case_in_python(phrase):
        return "".join(c.lower() if i % 2 else c.upper() for i, c in enumerate(phrase))

    phrases = [*PHRASES, "ŉǰΐ ﬃ ǅǅ éé"]
    expected = [phrase and alternate_case_in_python(phrase) for phrase in phrases]
    text.register_sql_functions(spark)
    for expression in (text.alternate_case("x"), expr("up_low_str(x)")):
        assert evaluate(spark, expression, phrases, StringType()) == expected


def test_alternating_flag_matches_alternate_case_of_boolean_string(spark):
    flags = evaluate(spark, messages.alternating_flag(col("x") == 1), [1, 0, None])
    strings = evaluate(
        spark, text.alternate_case("x"), ["true", "false", None], StringType()
    )
    assert flags == strings == ["TrUe", "FaLsE", None]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Includes deliberately invalid UTF-8 sequences.
    raw_values = [b"ok", b"", b"\xff\xfe", b"\xe2\x82 cut", b"\xed\xa0\x80"]
    decoded = evaluate(spark, text.utf8_text("x"), [*raw_values, None], BinaryType())
    assert decoded == [*(value.decode(errors="replace") for value in raw_values), None]


def test_day_buckets_are_start_inclusive_and_end_exclusive(spark):
    timestamps = [
        datetime(2025, 3, 3, tzinfo=UTC),
        datetime(2025, 3, 3, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    days = evaluate(spark, clock.utc_day("x"), timestamps, TimestampType())
    assert days == [date(2025, 3, 3), date(2025, 3, 3), date(1969, 12, 31)]
