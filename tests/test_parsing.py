"""Test payload parsing against Python's JSON parser on generated and corrupted input."""

import json
import random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from msgflow.functions import json_values
from msgflow.operators import enrichment, parsing
from msgflow.sources.schemas import ENRICHED_PAYLOAD_SCHEMA, build_schema
from tests.samples import (
    EDGE_CASE_FLAGS,
    EDGE_CASE_PAYLOADS,
    as_bytes,
    make_records_df,
    make_record,
)

NAMES = [
    "message_id",
    "is_even",
    "next_message_id",
    "Message_ID",
    "",
    "a.b",
    'q"',
    "é $1",
    "x*",
]
SCALARS = [0, 7, -13, 2**31, 2**63, 1.5, -0.25, 1e30, True, False, None]
TEXTS = [
    "",
    " ",
    "7",
    "true",
    "null",
    "a, b}",
    '"is_even": 1',
    "\\",
    "\n",
    "🙂",
    "$1",
    "Infinity",
]


def _random_json_value(rng, depth):
    draw = rng.random() if depth else 0
    if draw < 0.9:
        return json.dumps(rng.choice(SCALARS + TEXTS), ensure_ascii=rng.random() < 0.1)
    if draw < 0.95:
        return (
            "["
            + ", ".join(
                _random_json_value(rng, depth - 1) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    return _random_json_object(rng, depth - 1)


def _random_json_object(rng, depth):
    comma, colon = rng.choice(
        [(",", ":"), (", ", ": "), (", ", ": "), (" ,\n", " :\t")]
    )
    names = (json.dumps(name, ensure_ascii=False) for name in rng.choices(NAMES, k=4))
    members = [name + colon + _random_json_value(rng, depth) for name in names]
    return "{" + comma.join(members[: rng.randrange(5)]) + "}"


def _corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    inserted = rng.choice(["", *'{}[]",: \\0-.e'])
    return text[:position] + inserted + text[position + rng.randrange(2) :]


@pytest.fixture(scope="module")
def payloads():
    """Generate synthetic payloads, about a third of them deliberately corrupted."""
    rng = random.Random(3)
    valid_payloads = [_random_json_object(rng, 3) for _ in range(10_000)]
    duplicate_fields = ", ".join(['"message_id": 1'] * 31)
    wide_payloads = [
        "{" + duplicate_fields + ", ?}",
        json.dumps({f"f{n}": n for n in range(5000)}),
    ]
    return [
        *EDGE_CASE_PAYLOADS,
        *wide_payloads,
        *valid_payloads,
        *(_corrupt_text(rng, text) for text in valid_payloads[:5000]),
    ]


@pytest.fixture(scope="module")
def rows(spark, payloads):
    return make_records_df(
        spark, [make_record(offset, payload) for offset, payload in enumerate(payloads)]
    )


def decode_payload(payload):
    return (as_bytes(payload) or b"").decode(errors="replace")


def parse_leading_object(payload):
    try:
        parsed, _ = json.JSONDecoder().raw_decode(
            decode_payload(payload).lstrip(" \t\r\n")
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def to_canonical_json(value):
    """Encode as JSON that distinguishes 1, 1.0 and true. Unpaired surrogates become "?"."""
    return json.dumps(value, sort_keys=True, ensure_ascii=False).encode(
        errors="replace"
    )


def parse_nullable_json(text):
    return None if text is None else json.loads(text)


@pytest.mark.parametrize("names", [[], ["message_id"], ['q"'], NAMES])
def test_named_fields_match_python_parser(rows, payloads, names):
    columns = {f"field{index}": name for index, name in enumerate(names)}
    for row in parsing.with_fields(rows, columns).collect():
        expected = parse_leading_object(payloads[row.msg_offset])
        assert row.is_object == (expected is not None), row
        for column, name in columns.items():
            assert to_canonical_json(
                parse_nullable_json(row[column])
            ) == to_canonical_json((expected or {}).get(name)), row


def test_payloads_exercise_both_fast_path_and_json_parser(rows):
    objects_df = parsing.with_message_id(rows).where("is_object")
    assert (
        min(count for _, count in objects_df.groupBy("is_plain").count().collect())
        > 200
    )


def test_members_and_field_names_match_python_parser(rows, payloads):
    parsed_df = parsing.with_fields(parsing.with_members(rows), {})
    for row in parsed_df.withColumn("names", parsing.field_names()).collect():
        expected = parse_leading_object(payloads[row.msg_offset])
        if expected is None:
            assert (row.members, row.names) == (None, None)
        else:
            actual = {name: parse_nullable_json(text) for name, text in row.members}
            assert to_canonical_json(actual) == to_canonical_json(expected), row
            assert len(row.members) == len(expected)
            assert set(row.names) == set(expected)


def test_enrichment_preserves_other_fields(rows, payloads):
    for payload, message in zip(
        payloads, enrichment.enrich_open(rows).collect(), strict=True
    ):
        fields = parse_leading_object(payload)
        if fields is None:
            text = decode_payload(payload)
            fields = {"_corrupt_record": text} if text.strip(" \t\r\n") else {}
        message_id = fields.get("message_id")
        has_id = type(message_id) is int and -(2**63) <= message_id < 2**63
        fields["is_even"] = has_id and message_id % 2 == 0
        fields["next_message_id"] = (
            message_id + 1 if has_id and message_id + 1 < 2**63 else None
        )
        expected = {name: value for name, value in fields.items() if value is not None}
        assert to_canonical_json(json.loads(message.value)) == to_canonical_json(
            expected
        ), payload
        assert len(json.loads(message.value, object_pairs_hook=list)) == len(expected)


def test_parses_parity_flag_representations(spark):
    flagged_df = parsing.with_parity_flag(
        make_records_df(
            spark, [make_record(0, {"is_even": flag}) for flag in EDGE_CASE_FLAGS]
        )
    )
    assert [row.flag for row in flagged_df.collect()] == [True, False] * 5 + [True] + [
        None
    ] * 5


@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ('{"message_id":1,"is_even":false,"next_message_id":2}', ("ok", 1, False, 2)),
        ('{"message_id":-2147483648}', ("incomplete", -(2**31), None, None)),
        ('{"message_id":2147483648,"is_even":true}', ("wrong_type", None, True, None)),
        ('{"message_id":1.0,"next_message_id":2}', ("wrong_type", None, None, 2)),
        ('{"message_id":1,"is_even":"true"}', ("wrong_type", 1, None, None)),
        ('{"message_id":4', ("malformed", None, None, None)),
        ('[{"message_id":5}]', ("malformed", None, None, None)),
        (" \n", ("empty", None, None, None)),
        (None, ("empty", None, None, None)),
    ],
)
def test_invalid_field_does_not_affect_other_fields(spark, payload, expected):
    parsed_df = parsing.with_parse_status(
        make_records_df(spark, [make_record(0, payload)]), ENRICHED_PAYLOAD_SCHEMA
    )
    assert (
        tuple(parsed_df.select("status", *ENRICHED_PAYLOAD_SCHEMA.names).first())
        == expected
    )


def test_declared_fields_support_double_string_and_long_but_not_date(spark):
    df = make_records_df(
        spark, [make_record(0, {"amount": 3, "note": 'a "b"', "big": 2**40})]
    )
    schema = build_schema(amount=DoubleType(), note=StringType(), big=LongType())
    assert parsing.with_declared_fields(df, schema).select(*schema.names).first() == (
        3,
        'a "b"',
        2**40,
    )
    with pytest.raises(ValueError, match="cannot be declared as date"):
        json_values.get_reader(DateType())


def test_extract_fields_handles_column_name_collisions(spark):
    df = make_records_df(
        spark, [make_record(5, {"value": {"a": [1, " x "]}, "is_plain": "no"})] * 2
    )
    extracted_df = parsing.extract_fields(df, ["value", "is_plain", "missing"])
    assert extracted_df.collect() == [(0, 5, '{"a":[1," x "]}', "no", None)]


def test_numbers_and_emoji_are_preserved_verbatim(spark):
    amount, meta = (
        "12345678901234567890.25",
        r'{"🙂":[1.50,-0.0,1E+400,"#2.5 \\uD83D 🚚\"#"]}',
    )
    df = make_records_df(
        spark, [make_record(0, f'{{"amount": {amount}, "meta": {meta}}}')]
    )
    assert parsing.extract_fields(df, ["amount", "meta"]).first()[2:] == (amount, meta)
    enriched_json = enrichment.enrich_open(df).first().value
    assert enriched_json == f'{{"amount":{amount},"meta":{meta},"is_even":false}}'


def test_misplaced_or_malformed_decimal_invalidates_object(spark):
    # Deliberately malformed JSON members.
    members = [
        "1.5: 1",
        '"a": 01.5',
        '"a": 1.',
        '"a": 1.5.5',
        '"a": 1e',
        '"a": 1.5 2.5',
        "1.5",
    ]
    df = make_records_df(
        spark, [make_record(0, "{" + member + "}") for member in members]
    )
    assert parsing.with_message_id(df).where("is_object").isEmpty()


def test_filter_on_parsed_field_does_not_reparse_payload(spark, stored_dir):
    records_df = spark.read.parquet(f"{stored_dir}/inbound_records.parquet")
    filtered_df = (
        parsing.filter_valid_ids(records_df)
        .where(col("message_id") > 5)
        .select("message_id")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("from_json("), plan.count("regexp_extract(")) == (1, 1)
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(("size", "expected"), [(900, 1), (1100, None)])
def test_object_exceeding_json_parser_limits_yields_null_id(spark, size, expected):
    extras = "[" * size + "]" * size, f"[{'9' * size}]"
    df = make_records_df(
        spark,
        [make_record(0, f'{{"message_id": 1, "extra": {extra}}}') for extra in extras],
    )
    assert [row.message_id for row in parsing.with_message_id(df).collect()] == [
        expected
    ] * 2
