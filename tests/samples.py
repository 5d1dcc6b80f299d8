"""Small synthetic topics and tables for testing edge cases."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from msgflow.sources import schemas
from msgflow.sources.tables import from_rows
from msgflow.sources.topics import FolderTopic

START = datetime(2025, 3, 3, tzinfo=UTC)
MAX_LONG, MIN_LONG = 2**63 - 1, -(2**63)


def unicode_escape(character: str) -> str:
    """Return the JSON Unicode escape sequence for a character."""
    return "\\u" + format(ord(character), "04x")


# Synthetic test payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\x0c",
    "null",
    "7",
    '"quoted"',
    '""',
    "[]",
    '[{"message_id": 5}, {"message_id": 6}]',
    "{}",
    " { } trailing",
    "timeout after 17 ms",
    "timeout after 4 ms",
    "Timeout after ١٧ ms",
    b"\xffblob 1 \xfe",
    b"\xe2\x82 cut \xf0\x9f\x99 letters \xed\xa0\x80",
    b'{"message_id": 8, "note": "bad \xff\xc3 bytes"}',
    b'\xef\xbb\xbf{"message_id": 9}',
    '{"message_id": 4',
    '{"message_id": 4, "is_even": true, "note": "cut',
    '{"message_id": 4,}',
    '{"message_id": 4, "tags": [1,]}',
    "{message_id: 4}",
    '{"message_id": 04}',
    '{"message_id": +4}',
    '{"message_id": 4, "note": "raw\nbreak"}',
    '{"message_id": 4, "is_even": "raw\n}',
    '{"message_id": 4, "note": "\\q"}',
    '{"message_id": 10} trailing }',
    '{"message_id": 11}{"message_id": 12}',
    '\r\n {\n "message_id" : 13 ,\t"is_even" : false\n}\n',
    '{"message_id": "14"}',
    '{"message_id": " 14"}',
    '{"message_id": ""}',
    '{"message_id": 14.0}',
    '{"message_id": 14e0}',
    '{"message_id": -0}',
    '{"message_id": true}',
    '{"message_id": null, "gone": null, "kept": {"inner": null}}',
    '{"message_id": [15]}',
    '{"message_id": {"n": 15}}',
    '{"meta": {"message_id": 16}}',
    '{"Message_ID": 17, "Is_Even": true}',
    '{"message' + unicode_escape("_") + 'id": 18}',
    '{" message_id": 19, "message_id ": 19, "unparsed": "x"}',
    '{"note": "was \\"message_id\\": 20, \\" and \\\\", "message_id": 21}',
    '{"note": "'
    + unicode_escape('"')
    + " a \\"
    + unicode_escape('"')
    + " b \\\\"
    + unicode_escape('"')
    + ' c"}',
    '{"message_id": 1, "message_id": 22}',
    '{"message_id": 23, "message_id": null}',
    '{"message_id": 23, "message_id": "x"}',
    '{"message_id": "x", "is_even": true, "message_id": 24, "is_even": null}',
    '{"message_id": 25, "is_even": true, "is_even": 7,'
    + ' "next_message_id": 26, "next_message_id": 1.5}',
    '{"message_id": 26, "_corrupt_record": 5}',
    '{"_corrupt_record": "earlier", "is_even": false}',
    '{"message_id": 9223372036854775808,'
    + ' "next_message_id": -123456789012345678901234567890123456789012}',
    '{"message_id": 27, "": {"": [[], {}, [[null]]]}, "a/b~c": "[not nested]", "q\\" ": "{x}"}',
    '{"message_id": 28, "meta": {"z": 1, "a": [true, "x y", 2.5], "z": {"k": "é"}}, "tags": [ ]}',
    '{"message_id": 29, "deep": ' + '[{"d": ' * 9 + '"bottom"' + "}]" * 9 + "}",
    '{"message_id": 30, "note": "  🙂 \\n\\t\\\\ ", "amount": 1.25, "名前": "null", "a.b`c": 1}',
    '{"message_id": 31, "amount": 3, "note": "' + 'long \\" ' * 20_000 + '"}',
]

EDGE_CASE_FLAGS = [
    *(True, False, "true", "FALSE", " t ", "\tNo\n", "y", "f", 1, 0, "1"),
    *(1.0, 2, "", "unsure", {}),
]

EXTREME_IDS = [
    *(0, -1, -13, -20),
    *(2**14 - 1, 2**14, 2**16 - 1, 2**16, 2**39 - 1, 2**39 + 1),
    *(2**31 - 2, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, 2**53 + 1),
    *(MAX_LONG - 1, MAX_LONG, MIN_LONG),
]

KEYS = [
    None,
    None,
    "hot",
    "hot",
    "hot",
    "",
    " ",
    "Hot",
    "hot ",
    "ключ",
    "🙂",
    "￿",
    "rare",
]

PHRASES = [
    *(None, "", " ", "null", "true", "FALSE"),
    *("straße", "ßßß", "a😀bc", "ΣΣ ΟΣ", "İİıı", "ﬁﬁ", "a\nb'\"c"),
]

TABLE_SCHEMAS = {
    **{
        f"{name}_records": schemas.RECORD_SCHEMA
        for name in ("inbound", "upstream", "enriched", "mirror")
    },
    "offset_commits": schemas.COMMIT_SCHEMA,
    "consumer_groups": schemas.CONSUMER_GROUP_SCHEMA,
    "stored_messages": schemas.STORED_MESSAGE_SCHEMA,
    "phrases": schemas.PHRASE_SCHEMA,
}


def as_bytes(payload) -> bytes | None:
    if isinstance(payload, dict):
        payload = json.dumps(payload)
    return payload.encode() if isinstance(payload, str) else payload


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_record(
    offset: int, value=None, *, partition: int = 0, key=None, seconds: float = 0
) -> tuple:
    """Build a topic record. The payload may be bytes, a string or a dict."""
    return (
        offset,
        partition,
        "test",
        as_bytes(key),
        as_bytes(value),
        timestamp_at(seconds),
        0,
    )


def make_numbered_records(ids: Iterable[int]) -> list[tuple]:
    """Build raw records with the given message IDs, using each ID as the offset."""
    return [make_record(n, {"message_id": n}) for n in ids]


def enriched(ids: Iterable[int]) -> list[tuple]:
    """Build correctly enriched records with the given message IDs."""
    return [
        make_record(
            n, {"message_id": n, "is_even": n % 2 == 0, "next_message_id": n + 1}
        )
        for n in ids
    ]


def make_records_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_rows(spark, rows, schemas.RECORD_SCHEMA)


def append_to_topic(topic: FolderTopic, rows: Iterable[tuple]) -> FolderTopic:
    """Append rows to a folder topic as a single file."""
    topic.store(make_records_df(topic.spark, rows).coalesce(1))
    return topic


def read_payloads(topic: FolderTopic) -> list[dict]:
    """Return a topic's parsed JSON payloads in offset order."""
    return [
        json.loads(row.value) for row in topic.scan().orderBy("msg_offset").collect()
    ]


def read_message_ids(topic: FolderTopic) -> list[int]:
    return sorted(message["message_id"] for message in read_payloads(topic))


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _random_event_seconds(rng: random.Random, progress: float) -> float:
    """Sample an event time in seconds over 12 days, at or near batch, deadline and day boundaries."""
    day = (
        int(progress * 12)
        if rng.random() < 0.93
        else rng.randrange(int(progress * 12) + 1)
    )
    boundary = rng.choice([0, 0, 10, 20, 600, 1200, 1800, 3600, 4200, 86390])
    return day * 86400 + boundary + rng.choice([0, 0, 0, 1e-6, -1e-6, 3])


def _random_payload(rng: random.Random, is_enriched: bool):
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_PAYLOADS[:-1])
    typical_ids = [0, rng.randrange(90), rng.randrange(90)]
    message_id = rng.choice([*typical_ids, rng.choice(EXTREME_IDS)])
    if not is_enriched:
        return {
            "message_id": message_id,
            **({"revised": True} if rng.random() < 0.2 else {}),
        }
    is_even = rng.choice(EDGE_CASE_FLAGS) if rng.random() < 0.3 else message_id % 2 == 0
    invalid_next_ids = [
        None,
        message_id,
        message_id - 2,
        message_id + 3,
        str(message_id + 1),
        MIN_LONG,
    ]
    next_id = rng.choice(invalid_next_ids) if rng.random() < 0.2 else message_id + 1
    message = {"message_id": message_id, "is_even": is_even, "next_message_id": next_id}
    return json.dumps(message, separators=rng.choice([(",", ":"), (", ", ": ")]))


def _topic(rng: random.Random, is_enriched: bool) -> list[tuple]:
    payloads = EDGE_CASE_PAYLOADS + [
        _random_payload(rng, is_enriched) for _ in range(700)
    ]
    rng.shuffle(payloads)
    offsets = {0: 0, 1: 2**14 - 20, 2: 2**39 - 50, 7: 5}
    rows = [make_record(3, {"message_id": 2}, partition=9, key="gone quiet")]
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 0, 1, 2, 7] if index < 150 else [0, 0, 1, 2])
        seconds = _random_event_seconds(rng, index / len(payloads))
        key = rng.choice(KEYS) if partition != 7 else None
        row = make_record(
            offsets[partition], payload, partition=partition, key=key, seconds=seconds
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
        offsets[partition] += rng.choice([1] * 12 + [2, 5, 40_000])
    rng.shuffle(rows)
    return rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables, with duplicates, ties, gaps, late data, hot keys and every edge-case payload."""
    rng = random.Random(seed)
    inbound = _topic(rng, is_enriched=False)
    commits = [
        ("enricher", 7, 10**9, timestamp_at(2e6), None),
        ("enricher", 9, 4, timestamp_at(0), None),
        ("reader", 9, 2, timestamp_at(0), "m"),
        ("reader", 42, 5, timestamp_at(0), "m"),
        ("reader", 42, 1, timestamp_at(86400), "m"),
    ]
    for offset, partition, *_, produced_at, _ in rng.sample(inbound, 200):
        group = rng.choice(["enricher", "Enricher", "reader", "unlisted"])
        committed_at = produced_at + timedelta(
            seconds=rng.choice([0, 0, 10, 86400, -86400])
        )
        if group != "enricher" or committed_at < timestamp_at(4 * 86400):
            commit = (
                group,
                partition,
                offset + rng.choice([0, 1, 1, -3]),
                committed_at,
                "m",
            )
            commits += [commit] * rng.choice([1, 1, 2])
    stored_messages = [
        (
            message_id,
            rng.choice([None, "old"]),
            rng.choice([None, timestamp_at(_random_event_seconds(rng, 0.9))]),
        )
        for message_id in range(40, 120)
    ]
    return {
        "inbound_records": inbound,
        "upstream_records": _topic(rng, is_enriched=False),
        "enriched_records": _topic(rng, is_enriched=True),
        "mirror_records": _topic(rng, is_enriched=True),
        "offset_commits": commits,
        "consumer_groups": [
            ("enricher", "earliest"),
            ("Enricher", "latest"),
            ("reader", None),
            ("new", "earliest"),
            ("shouting", "EARLIEST"),
        ],
        "stored_messages": stored_messages,
        "phrases": list(enumerate(PHRASES + PHRASES[:4] + ["long text " * 3000])),
    }
