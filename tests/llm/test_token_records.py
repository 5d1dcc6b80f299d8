import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from msgflow.llm import queries
from msgflow.llm.token_records import (
    CorruptRecordError,
    Record,
    serialize_record,
    read_token_records,
    deserialize_record,
    write_token_records,
)
from msgflow.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    sort_rows,
    edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

ROWS = [*edge_case_documents(), *((n, random_text(n, n)) for n in range(70, 10, -1))]


def encode_texts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "data set"
    docs = with_conflicting_columns(table(spark, ROWS), "start", "token_ids")
    write_token_records(
        docs, str(path), tokenizer_path(queries.BYTE_TOKENIZER), shard_bytes=2000
    )
    return path


def test_round_trip_returns_all_rows_in_id_order(spark, folder):
    rows = read_token_records(spark, str(folder)).orderBy("start").collect()
    ids, texts = zip(*ROWS)
    assert [row.doc_id for row in rows] == sorted(ids, key=lambda i: (i is None, i))
    assert sort_rows((row.doc_id, row.token_ids) for row in rows) == sort_rows(
        zip(ids, encode_texts(texts))
    )
    lengths = [len(row.token_ids) for row in rows]
    assert [row.start for row in rows] == [0, *accumulate(lengths[:-1])]


def test_shards_can_be_parsed_from_length_prefixes_alone(folder):
    shards = sorted(folder.glob("*.records"))
    count = 0
    assert len(shards) > 5
    for shard in shards:
        data, offset = shard.read_bytes(), 0
        for indexed_offset, size, _ in struct.iter_unpack(
            "<3Q", shard.with_suffix(".index").read_bytes()
        ):
            (length,) = struct.unpack_from("<Q", data, offset)
            crc = zlib.crc32(data[offset + 12 : offset + 12 + length])
            (masked_crc,) = struct.unpack_from("<I", data, offset + 12 + length)
            assert masked_crc == ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32
            assert (indexed_offset, size) == (offset, length + 16)
            offset, count = offset + size, count + 1
        assert offset == len(data)
    assert count == len(ROWS)


def test_seeded_shuffle_is_deterministic(spark, folder):
    first, same_seed, other_seed = (
        read_token_records(spark, str(folder), n).collect() for n in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert sort_rows(first) == sort_rows(
        read_token_records(spark, str(folder)).collect()
    )


def test_deserialize_rejects_corrupt_or_truncated_frames():
    frame = serialize_record(Record(7, np.array([1, 2, 70_000], "<u4")))
    assert deserialize_record(frame).token_ids.tolist() == [1, 2, 70_000]
    # Deliberately corrupt the frame with a bit flip or truncation at each byte position.
    for pos in range(len(frame)):
        flipped = frame[:pos] + bytes([frame[pos] ^ 1]) + frame[pos + 1 :]
        for corrupt_frame in (flipped, frame[:pos]):
            with pytest.raises(CorruptRecordError):
                deserialize_record(corrupt_frame)


def test_write_refuses_to_overwrite_existing_dataset(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_records(
            table(spark, []), str(folder), tokenizer_path(queries.BYTE_TOKENIZER)
        )


def test_token_records_query_on_stored_documents(spark, stored_dir):
    ids, texts = zip(
        *sorted(
            queries.read_corpus_table(spark, stored_dir)["doc_id", "text"].collect()
        )
    )
    sequences = encode_texts(texts)
    lengths = [len(sequence) for sequence in sequences]
    checksums = [zlib.crc32(np.array(sequence, "<u4")) for sequence in sequences]
    expected = list(zip(ids, [0, *accumulate(lengths)], lengths, checksums))
    assert sorted(queries.token_records(spark, stored_dir).collect()) == expected
