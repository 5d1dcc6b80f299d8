"""Tests for quarantine redrive and redelivery, using synthetic malformed payloads."""

import json
import re
from decimal import Decimal

import pytest

from msgflow.operators import repairs
from msgflow.plans import inputs
from msgflow.plans.repairs import quarantine_redrive
from tests.compare import to_sorted_rows
from tests.samples import (
    MAX_LONG,
    timestamp_at,
    enriched,
    make_records_df,
    read_message_ids,
    make_numbered_records,
    read_payloads,
    make_record,
)

REPAIRABLE = {
    '[ {"message_id": 1} ] ': (1, "unwrap"),
    '{"Message_ID": 2}': (2, "rename"),
    '{"message_id": "-003"}': (-3, "retype"),
    '{"message_id": 4.000}': (4, "retype"),
    '{"message_id": 0.05E+2}': (5, "retype"),
    '{"message_id": 600e-2}': (6, "retype"),
    '{"message_id": -0.0e99999999999}': (0, "retype"),
    '{"message_id": 9.223372036854775807e18}': (MAX_LONG, "retype"),
    '{"message_id": "7", "MESSAGE_ID": 8}': (7, "retype"),
    '[{"MESSAGE_id": "9"}]': (9, "unwrap,rename,retype"),
}

UNREPAIRABLE = [
    None,
    '{"message_id": "4',
    '[{"message_id": 1}',
    '[{"message_id": 1}] more',
    '[{"message_id": 1}, 2]',
    '[[{"message_id": 1}]]',
    '["{\\"message_id\\": 1}"]',
    '{"Message_ID": 1, "MESSAGE_ID": 1}',
    '{"message_id": true, "Message_ID": 1}',
    '{"meſſage_id": 1}',
    '{"message_id": "1.0"}',
    '{"message_id": " 1"}',
    '{"message_id": "١"}',
    '{"message_id": 1.0000000000000000000000000000000000000001}',
    '{"message_id": 9.223372036854775808e18}',
    '{"message_id": 1e999999999}',
]


def reference_repaired_id(payload):
    """Return the repaired ID or None, using a pure-Python unwrap, rename and retype."""
    try:
        if (payload or "").lstrip().startswith("["):
            (fields,) = json.loads(payload, parse_float=Decimal)
        else:
            fields, _ = json.JSONDecoder(parse_float=Decimal).raw_decode(
                payload.lstrip(" \t\r\n")
            )
        id_keys = [
            name
            for name in fields.keys()
            if name.isascii() and name.lower() == "message_id"
        ]
        (name,) = ["message_id"] if "message_id" in id_keys else id_keys
    except (AttributeError, ValueError):
        return None
    value = fields[name]
    is_int_string = isinstance(value, str) and re.fullmatch("-?[0-9]+", value)
    is_integral = is_int_string or type(value) in (int, Decimal) and value == int(value)
    return (
        int(value) if is_integral and -MAX_LONG - 1 <= int(value) <= MAX_LONG else None
    )


def test_repairs_only_unambiguous_ids(spark):
    df = make_records_df(
        spark,
        [
            make_record(n, payload)
            for n, payload in enumerate([*REPAIRABLE, *UNREPAIRABLE])
        ],
    )
    actual = to_sorted_rows(
        repairs.with_repairs(df).select("msg_offset", "message_id", "repairs")
    )
    expected = [*REPAIRABLE.values(), *[(None, None)] * len(UNREPAIRABLE)]
    assert [row[1:] for row in actual] == expected


def test_redrive_query_matches_reference_implementation(spark, data_dir):
    missing_id_df = repairs.records_without_id(
        inputs.records(spark, data_dir, "inbound")
    )
    input_rows = to_sorted_rows(
        missing_id_df.selectExpr(
            "partition_id", "msg_offset", "make_valid_utf8(string(value))"
        )
    )
    actual = to_sorted_rows(quarantine_redrive(spark, data_dir))
    for (*position, payload), row in zip(input_rows, actual, strict=True):
        *actual_position, status, message_id, applied_repairs, value = row
        assert (actual_position, message_id) == (
            position,
            reference_repaired_id(payload),
        )
        if message_id is None:
            assert (status, applied_repairs, value) == ("kept", None, payload)
        else:
            assert (
                status == "redriven"
                and applied_repairs
                and json.loads(value)["message_id"] == message_id
            )


def test_redrive_is_idempotent_and_preserves_keys_timestamps_and_fields(
    spark, new_topic, tmp_path, crash_and_restart
):
    payload = {"note": "é", "gone": None, "meta": {"n": 1.5}}
    rows = [
        make_record(0, {"message_id": "1", **payload}, key="k", seconds=5),
        make_record(1, b"\xff?"),
    ] * 2
    quarantine = repairs.Quarantine(spark, str(tmp_path / "held"))
    retry_topic = new_topic("retry")

    crash_and_restart(
        lambda: quarantine.redrive(
            make_records_df(spark, rows + make_numbered_records([2])), retry_topic
        ),
        2,
    )
    quarantine.redrive(
        make_records_df(spark, [*rows, make_record(3, '[{"message_id": 3}]')]),
        retry_topic,
    )

    assert read_payloads(retry_topic) == [
        {"message_id": 1, **payload},
        {"message_id": 3},
    ]
    metadata = to_sorted_rows(
        retry_topic.read().select("msg_key", "msg_ts", "ts_type")
    )[-1]
    assert metadata == (b"k", timestamp_at(5).replace(tzinfo=None), 0)
    assert to_sorted_rows(quarantine.remaining.read().select("value")) == [(b"\xff?",)]


def test_redelivery_after_partial_failure_writes_no_duplicates(
    spark, new_topic, monkeypatch
):
    raw_df = make_records_df(
        spark,
        [
            *make_numbered_records([1, 2, 2, 3]),
            make_record(0, {"message_id": 3, "new": 1}, seconds=1),
        ],
    )
    first_topic = new_topic("first")
    second_topic = new_topic("second")
    sinks = [
        repairs.ResumableSink(make_records_df(spark, enriched([1, 2])), first_topic),
        repairs.ResumableSink(make_records_df(spark, enriched([3])), second_topic),
    ]
    with monkeypatch.context() as patch, pytest.raises(repairs.RedeliveryError):
        patch.setattr(second_topic, "publish", lambda *_: True)
        repairs.redeliver_missing(raw_df, sinks)
    repairs.redeliver_missing(raw_df, sinks)
    latest_payload = {"message_id": 3, "new": 1, "is_even": False, "next_message_id": 4}
    assert read_payloads(first_topic) == [latest_payload]
    assert read_message_ids(second_topic) == [1, 2]
